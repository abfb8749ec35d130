WITH requests AS (
    SELECT DISTINCT league_id, unnest(range(1, 39))::INT AS gameweek FROM fixture_responses
)
SELECT league_id, gameweek, 'fixtures?event=' || gameweek AS endpoint,
       if(response_id IS NULL, 404, r.http_status) AS http_status, sha256(body) AS body_sha256,
       coalesce(r.http_status = 200 AND length(body) > 0, false) AS ok
FROM requests LEFT JOIN fixture_responses r USING (league_id, gameweek)
QUALIFY row_number()
    OVER (PARTITION BY league_id, gameweek ORDER BY fetched_at DESC, response_id DESC) = 1
