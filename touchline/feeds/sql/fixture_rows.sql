-- with: feeds/sound_items
SELECT (item ->> 'code')::BIGINT AS code,
       (item ->> 'event')::INT AS event,
       (item ->> 'id')::BIGINT AS id,
       (item ->> 'team_h')::BIGINT AS h_team,
       (item ->> 'team_h_difficulty')::INT AS h_team_diff,
       (item ->> 'team_a')::BIGINT AS a_team,
       (item ->> 'team_a_difficulty')::INT AS a_team_diff,
       coalesce((item ->> 'team_h_score')::INT, 0) AS h_score,
       coalesce((item ->> 'team_a_score')::INT, 0) AS a_score,
       pull_id, response_id, fetched_at
FROM sound_items WHERE feed = 'fixtures'
