SELECT p.* EXCLUDE (code), p.code AS player_code, teams.short_name,
       p.transfers_in::BIGINT - p.transfers_out AS net_transfers,
       MAP {1: 'Goal Keeper', 2: 'Defender', 3: 'Midfielder', 4: 'Forward'}[p.element_type]
           AS player_type
FROM player_current_status p JOIN teams ON teams.id = p.team_id
