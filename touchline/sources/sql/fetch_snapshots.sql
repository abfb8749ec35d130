SELECT league_id, 'snapshot/' AS endpoint, http_status, sha256(body) AS body_sha256,
       coalesce(http_status = 200 AND length(body) > 0, false) AS ok
FROM snapshot_responses
QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, response_id DESC) = 1
