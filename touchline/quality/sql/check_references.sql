WITH misses(reference, missing_value) AS (
    SELECT 'player_current_status.team_id', team_id::VARCHAR
    FROM player_current_status ANTI JOIN teams t ON team_id = t.id
    UNION ALL
    SELECT 'fixtures.h_team', h_team::VARCHAR FROM fixtures ANTI JOIN teams t ON h_team = t.id
    UNION ALL
    SELECT 'fixtures.a_team', a_team::VARCHAR FROM fixtures ANTI JOIN teams t ON a_team = t.id
    UNION ALL
    SELECT 'player_histories.player_code', player_code::VARCHAR
    FROM player_histories ANTI JOIN player_current_status ON player_code = code
    UNION ALL
    SELECT 'player_histories.fixture_code', fixture_code::VARCHAR
    FROM player_histories ANTI JOIN fixtures ON fixture_code = code
    UNION ALL
    SELECT 'player_histories.team', team FROM player_histories ANTI JOIN teams ON team = short_name
    UNION ALL
    SELECT 'player_histories.opponent_team', opponent_team
    FROM player_histories ANTI JOIN teams ON opponent_team = short_name
)
SELECT *, count(*) AS row_count FROM misses WHERE missing_value IS NOT NULL GROUP BY ALL
