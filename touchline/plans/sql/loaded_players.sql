-- with: feeds/player_rows
WITH stored AS (SELECT *, code::VARCHAR AS row_key FROM player_current_status),
incoming AS (SELECT *, code::VARCHAR AS row_key FROM player_rows),
judged AS (SELECT * FROM response_verdicts WHERE feed = 'elements')
SELECT * FROM {{plans/upserted}}
