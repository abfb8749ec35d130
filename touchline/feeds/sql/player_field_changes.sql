-- with: feeds/sound_items
WITH field_values AS (
    SELECT (item ->> 'code')::BIGINT AS player_code, response_id, field, fetched_at,
           (item ->> field)::BIGINT AS new_value
    FROM sound_items,
         unnest(['team', 'element_type', 'now_cost', 'total_points',
                 'chance_of_playing_next_round']) AS tracked(field)
    WHERE feed = 'elements'
)
SELECT player_code, response_id, field, fetched_at AS changed_at,
       lag(new_value) OVER versions AS old_value, new_value
FROM field_values
WINDOW versions AS (PARTITION BY player_code, field ORDER BY fetched_at, response_id)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
