-- with: feeds/player_rows
WITH starts AS (
    SELECT *, [team_id, element_type, now_cost] IS DISTINCT FROM
              lag([team_id, element_type, now_cost])
              OVER (PARTITION BY code ORDER BY fetched_at, response_id) AS opens
    FROM player_rows
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY code ORDER BY fetched_at, response_id) AS number
    FROM starts
),
periods AS (
    SELECT code AS player_code, number::INT AS version_no, team_id, element_type, now_cost,
           min(fetched_at) AS valid_from, count(*) AS snapshots
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (snapshots),
       lead(valid_from) OVER (PARTITION BY player_code ORDER BY version_no) AS valid_to,
       valid_to IS NULL AS is_current, snapshots
FROM periods
