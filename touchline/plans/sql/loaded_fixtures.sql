-- with: feeds/fixture_rows
WITH stored AS (SELECT *, code::VARCHAR AS row_key FROM fixtures),
incoming AS (SELECT *, code::VARCHAR AS row_key FROM fixture_rows),
judged AS (SELECT * FROM response_verdicts WHERE feed = 'fixtures')
SELECT * FROM {{plans/upserted}}
