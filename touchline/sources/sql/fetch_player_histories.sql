WITH requests AS (SELECT DISTINCT id AS player_id FROM player_current_status WHERE id IS NOT NULL)
SELECT player_id, 'history/' || player_id || '/' AS endpoint,
       if(response_id IS NULL, 404, r.http_status) AS http_status, sha256(body) AS body_sha256,
       coalesce(r.http_status = 200 AND length(body) > 0, false) AS ok
FROM requests LEFT JOIN history_responses r USING (player_id)
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC, response_id DESC) = 1
