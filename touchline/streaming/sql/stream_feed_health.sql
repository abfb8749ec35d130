SELECT league_id, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       count(*) AS responses,
       count(*) FILTER (http_status IS DISTINCT FROM 200 OR coalesce(body, '') = '') AS failed,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
       max(landed_at) AS last_landed_at
FROM (SELECT DISTINCT * FROM history_responses)
GROUP BY ALL
