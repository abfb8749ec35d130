-- with: reports/fixture_sides
SELECT h.player_code, h.fixture_code, h.was_home, h.points, h.cs, p.element_type, s.difficulty,
       s.opponent AS opponent_id
FROM player_histories h
JOIN fixture_sides s ON s.code = h.fixture_code AND s.is_home = h.was_home
JOIN player_current_status p ON p.code = h.player_code
WHERE h.minutes_played > 0 AND h.points IS NOT NULL AND p.element_type IS NOT NULL
