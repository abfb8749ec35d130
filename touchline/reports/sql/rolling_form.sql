WITH so_far AS (
    SELECT w.player_code, w.event, h.points,
           h.event >= w.event - 4 AND h.minutes_played > 0 AS in_form
    FROM (SELECT DISTINCT player_code, event FROM player_histories) w
    JOIN player_histories h ON h.player_code = w.player_code AND h.event <= w.event
)
SELECT player_code, event, count(*) FILTER (in_form) AS matches,
       (sum(points) FILTER (in_form))::BIGINT AS last_5_total_points,
       round(100 * last_5_total_points / count(points) FILTER (in_form)) / 100 AS avg_points,
       coalesce(sum(points), 0)::BIGINT AS season_points
FROM so_far GROUP BY player_code, event
