-- with: feeds/history_rows
WITH stored AS (SELECT *, player_code || ':' || fixture_code AS row_key FROM player_histories),
incoming AS (
    SELECT * EXCLUDE (missed),
           CASE WHEN missed IS NULL THEN player_code || ':' || fixture_code END AS row_key
    FROM history_rows
),
judged AS (SELECT * FROM response_verdicts WHERE feed = 'history')
SELECT * FROM {{plans/upserted}}
