-- with: feeds/history_fields
-- with: feeds/current_id_lookups
SELECT p.code AS player_code, f.code AS fixture_code, f.event,
       r.* EXCLUDE (element, fixture, opponent),
       club.short_name AS team, rival.short_name AS opponent_team,
       CASE WHEN p.code IS NULL THEN 'player' WHEN f.code IS NULL THEN 'fixture'
            WHEN club.id IS NULL THEN 'club' WHEN rival.id IS NULL THEN 'opponent' END AS missed
FROM history_fields r
LEFT JOIN current_id_lookups p ON p.kind = 'player' AND p.id = r.element
LEFT JOIN current_id_lookups f ON f.kind = 'fixture' AND f.id = r.fixture
LEFT JOIN teams club ON club.id = p.team_id
LEFT JOIN teams rival ON rival.id = r.opponent
