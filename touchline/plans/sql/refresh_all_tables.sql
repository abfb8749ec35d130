-- with: plans/loaded_teams
-- with: plans/loaded_fixtures
-- with: plans/loaded_players
WITH teams AS (FROM loaded_teams),
fixtures AS (FROM loaded_fixtures),
player_current_status AS (FROM loaded_players),
all_rows AS (
    SELECT 'teams' AS table_name, action, rejected_pulls, updated_at FROM teams
    UNION ALL
    SELECT 'fixtures', action, rejected_pulls, updated_at FROM fixtures
    UNION ALL
    SELECT 'player_current_status', action, rejected_pulls, updated_at FROM player_current_status
    UNION ALL
    SELECT 'player_histories', action, rejected_pulls, updated_at FROM {{plans/loaded_histories}}
)
SELECT table_name, count(updated_at) FILTER (action IS DISTINCT FROM 'insert') AS rows_before,
       count(*) FILTER (action = 'insert') AS inserted,
       count(*) FILTER (action = 'update') AS updated,
       count(updated_at) AS rows_after, coalesce(max(rejected_pulls), 0) AS rejected_pulls,
       max(updated_at) AS last_updated_at
FROM unnest(['teams', 'fixtures', 'player_current_status', 'player_histories']) AS t(table_name)
LEFT JOIN all_rows USING (table_name)
GROUP BY table_name
