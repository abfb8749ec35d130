-- with: feeds/sound_items
SELECT response_id, position::INT AS position,
       strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%d') AS fetch_date,
       (item ->> 'element')::BIGINT AS element,
       (item ->> 'fixture')::BIGINT AS fixture,
       (item ->> 'opponent_team')::BIGINT AS opponent_team,
       (item ->> 'was_home')::BOOLEAN AS was_home,
       (item ->> 'minutes')::INT AS minutes,
       (item ->> 'total_points')::INT AS total_points,
       (item ->> 'value')::INT AS value,
       (item ->> 'ict_index')::DECIMAL(12, 4) AS ict_index,
       round(ict_index)::INT AS ict
FROM sound_items WHERE feed = 'history'
