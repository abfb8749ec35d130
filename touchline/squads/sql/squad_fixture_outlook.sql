-- with: squads/holdings
-- with: reports/fixture_sides
SELECT squad_id, count(DISTINCT player_code) AS players, count(week) AS player_matches,
       avg(difficulty) AS mean_difficulty,
       players - count(DISTINCT player_code) FILTER (week = 31) AS idle_next_week
FROM holdings
LEFT JOIN player_current_status p ON p.code = player_code
LEFT JOIN fixture_sides ON team = team_id AND week BETWEEN 31 AND 35
GROUP BY squad_id
