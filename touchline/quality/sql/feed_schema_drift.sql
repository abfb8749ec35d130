-- with: feeds/landed_items
WITH fields AS (
    SELECT feed, fetched_at, unnest(json_keys(item)) AS field,
           unnest(json_type(item, '$.*')) AS value_type
    FROM landed_items WHERE json_type(item) = 'OBJECT'
)
SELECT feed, field,
       CASE WHEN value_type = 'VARCHAR' THEN 'string'
            WHEN value_type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(value_type)
            ELSE 'number' END AS json_type,
       count(*) AS records, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM fields GROUP BY ALL
