-- with: feeds/fixture_rows
WITH versions AS (
    SELECT code, NULL AS response_id, updated_at AS seen_at, event, h_team, a_team FROM fixtures
    UNION ALL
    SELECT code, response_id, fetched_at, event, h_team, a_team FROM fixture_rows r
    WHERE NOT EXISTS (FROM fixtures f WHERE f.code = r.code AND r.fetched_at <= f.updated_at)
)
SELECT code, response_id, seen_at, lag(event) OVER history AS old_event, event AS new_event,
       h_team, a_team
FROM versions
WINDOW history AS (PARTITION BY code ORDER BY seen_at, response_id)
QUALIFY row_number() OVER history > 1 AND old_event IS DISTINCT FROM new_event
