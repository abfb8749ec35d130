-- with: feeds/sound_items
SELECT (item ->> 'id')::BIGINT AS id,
       item ->> 'name' AS name,
       item ->> 'short_name' AS short_name,
       (item ->> 'strength')::INT AS strength,
       (item ->> 'strength_overall_away')::INT AS strength_overall_away,
       (item ->> 'strength_overall_home')::INT AS strength_overall_home,
       pull_id, response_id, fetched_at
FROM sound_items WHERE feed = 'teams'
