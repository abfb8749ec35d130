-- with: plans/loaded_fixtures
-- with: plans/loaded_players
WITH fixtures AS (FROM loaded_fixtures),
player_current_status AS (FROM loaded_players),
all_rows AS (
    SELECT 'fixtures' AS table_name, * FROM fixtures
    UNION ALL BY NAME
    SELECT 'player_current_status' AS table_name, * FROM player_current_status
    UNION ALL BY NAME
    SELECT 'player_histories' AS table_name, * FROM {{plans/loaded_histories}}
)
SELECT table_name, row_key, action, created_at, updated_at, last_seen_at
FROM all_rows WHERE action IS NOT NULL
