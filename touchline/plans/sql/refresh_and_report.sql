-- with: plans/loaded_teams
-- with: plans/loaded_fixtures
-- with: plans/loaded_players
WITH teams AS (FROM loaded_teams),
fixtures AS (FROM loaded_fixtures),
player_current_status AS (FROM loaded_players),
refreshed_histories AS {{plans/loaded_histories}}
SELECT * FROM (
    WITH player_histories AS (FROM refreshed_histories)
    SELECT * FROM {{reports/value_for_money}}
)
