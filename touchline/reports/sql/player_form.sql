-- Whole numbers are divided once, which is exact at a half, so round() goes away from zero there.
SELECT player_code,
       round(100 * sum(points) / count(points)) AS mean_hundredths,
       sum(points)::BIGINT AS recent_points,
       sum(minutes_played)::BIGINT AS recent_minutes
FROM player_histories
WHERE event >= 25 AND minutes_played > 0
GROUP BY ALL
