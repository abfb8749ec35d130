-- with: feeds/sound_items
SELECT response_id, position::INT AS position,
       unnest(from_json(item, '{
           "code": "BIGINT", "event": "INT", "id": "BIGINT",
           "team_h": "BIGINT", "team_h_difficulty": "INT",
           "team_a": "BIGINT", "team_a_difficulty": "INT",
           "team_h_score": "INT", "team_a_score": "INT"}'))
FROM sound_items WHERE feed = 'fixtures'
