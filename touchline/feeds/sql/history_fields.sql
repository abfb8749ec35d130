-- with: feeds/sound_items
-- History records under their column names, before any id is looked up.
SELECT (item ->> 'element')::BIGINT AS element,
       (item ->> 'fixture')::BIGINT AS fixture,
       (item ->> 'opponent_team')::BIGINT AS opponent,
       (item ->> 'assists')::INT AS assists,
       (item ->> 'bonus')::INT AS bonus,
       (item ->> 'bps')::INT AS bps,
       (item ->> 'clean_sheets')::INT AS cs,
       (item ->> 'goals_conceded')::INT AS gc,
       (item ->> 'goals_scored')::INT AS gs,
       round((item ->> 'ict_index')::DECIMAL(12, 4))::INT AS ict,
       (item ->> 'minutes')::INT AS minutes_played,
       (item ->> 'penalties_missed')::INT AS penalties_missd,
       (item ->> 'penalties_saved')::INT AS penalties_saved,
       (item ->> 'saves')::INT AS saves,
       (item ->> 'own_goals')::INT AS og,
       (item ->> 'selected')::INT AS selected,
       (item ->> 'total_points')::INT AS points,
       (item ->> 'transfers_in')::INT AS transfers_in,
       (item ->> 'transfers_out')::INT AS transfers_out,
       (item ->> 'transfers_balance')::INT AS transfers_balance,
       (item ->> 'value')::INT AS price,
       (item ->> 'yellow_cards')::INT AS yellow_cards,
       (item ->> 'red_cards')::INT AS red_cards,
       (item ->> 'was_home')::BOOLEAN AS was_home,
       pull_id, response_id, fetched_at
FROM sound_items WHERE feed = 'history'
