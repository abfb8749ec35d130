-- One row per distinct response and feed; items is null unless the body holds the feed's array.
WITH bodies AS (
    SELECT DISTINCT 'teams' AS feed, 'teams' AS table_name, '$.teams' AS path,
           response_id, pull_id, league_id, fetched_at, landed_at, body
    FROM snapshot_responses
    UNION ALL
    SELECT DISTINCT 'elements', 'player_current_status', '$.elements',
           response_id, pull_id, league_id, fetched_at, landed_at, body
    FROM snapshot_responses
    UNION ALL
    SELECT DISTINCT 'fixtures', 'fixtures', '$',
           response_id, pull_id, league_id, fetched_at, landed_at, body
    FROM fixture_responses
    UNION ALL
    SELECT DISTINCT 'history', 'player_histories', '$.history',
           response_id, pull_id, league_id, fetched_at, landed_at, body
    FROM history_responses
),
opened AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, path) AS found FROM bodies
)
SELECT feed, table_name, response_id, pull_id, league_id, fetched_at, landed_at,
       CASE WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty_body'
            WHEN NOT json_valid(body) THEN 'malformed_json'
            WHEN json_type(found) IS DISTINCT FROM 'ARRAY' THEN 'missing_array'
       END AS body_fault,
       CASE WHEN json_type(found) = 'ARRAY' THEN json_extract(found, '$[*]') END AS items
FROM opened
