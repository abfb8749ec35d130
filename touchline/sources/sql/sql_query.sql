SELECT p.team_id, h.was_home, t.short_name,
       count(DISTINCT p.code) AS players, count(DISTINCT f.code) AS matches,
       sum(h.points)::BIGINT AS points
FROM player_histories h
JOIN fixtures f ON f.code = h.fixture_code
JOIN player_current_status p ON p.code = h.player_code
JOIN teams t ON t.id = p.team_id
WHERE h.minutes_played > 0 AND f.event BETWEEN 25 AND 29
GROUP BY ALL
