WITH matches AS (
    SELECT player_code, event, minutes_played AS minutes, minutes_played >= 60 AS is_full,
           row_number() OVER (PARTITION BY player_code ORDER BY event, fixture_code) AS n
    FROM player_histories WHERE event IS NOT NULL AND minutes_played IS NOT NULL
),
streaks AS (
    SELECT *, n - max(if(is_full, 0, n)) OVER (PARTITION BY player_code ORDER BY n) AS streak
    FROM matches
)
SELECT player_code, count(*) AS matches, count(*) FILTER (is_full) AS full_games,
       avg(minutes) AS mean_minutes, stddev_pop(minutes) AS minutes_stddev,
       max(streak) AS longest_run, arg_max(streak, n) AS current_run,
       avg(minutes) FILTER (event >= 25) - avg(minutes) FILTER (event < 25) AS minutes_trend
FROM streaks GROUP BY player_code
