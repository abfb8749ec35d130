-- with: feeds/team_rows
WITH stored AS (SELECT *, id::VARCHAR AS row_key FROM teams),
incoming AS (SELECT *, id::VARCHAR AS row_key FROM team_rows),
judged AS (SELECT * FROM response_verdicts WHERE feed = 'teams')
SELECT * FROM {{plans/upserted}}
