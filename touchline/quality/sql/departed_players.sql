-- with: feeds/sound_items
WITH listings AS (
    SELECT (item ->> 'code')::BIGINT AS code, (item ->> 'id')::BIGINT AS id, fetched_at,
           rank() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, response_id DESC) = 1
               AS is_current
    FROM sound_items WHERE feed = 'elements'
)
SELECT code AS player_code, second_name, team_id,
       (SELECT max(fetched_at) FROM listings l WHERE l.code = p.code) AS last_seen_at,
       EXISTS (FROM listings l WHERE is_current AND l.id = p.id) AS id_reused
FROM player_current_status p
WHERE NOT EXISTS (FROM listings l WHERE is_current AND l.code = p.code)
