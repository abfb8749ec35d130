-- with: feeds/sound_items
WITH accepted AS (
    SELECT (item ->> 'code')::BIGINT AS player_code, fetched_at, item
    FROM sound_items WHERE feed = 'elements'
    QUALIFY coalesce(fetched_at > max(fetched_at) OVER (
        PARTITION BY player_code ORDER BY landed_at, response_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
),
watched(field, alert) AS (
    VALUES ('now_cost', 'price'), ('team', 'club'), ('chance_of_playing_next_round', 'availability')
)
SELECT player_code, fetched_at, alert, lag((item ->> field)::BIGINT) OVER versions AS old_value,
       (item ->> field)::BIGINT AS new_value
FROM accepted, watched
WINDOW versions AS (PARTITION BY player_code, alert ORDER BY fetched_at)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
