WITH sums AS (
    SELECT player_code, count(*) AS matches,
           [sum(points), sum(minutes_played), sum(gs), sum(assists), sum(bonus)] AS summed
    FROM player_histories GROUP BY ALL
),
compared AS (
    SELECT coalesce(code, player_code) AS player_code,
           ['total_points', 'minute_play', 'gs', 'a', 'bonus'][n] AS measure,
           [total_points, minute_play, gs, a, bonus][n]::BIGINT AS snapshot_value,
           coalesce(summed[n], 0)::BIGINT AS history_value,
           snapshot_value - history_value AS difference,
           coalesce(matches, 0) AS history_rows
    FROM player_current_status FULL JOIN sums ON code = player_code, range(1, 6) AS measures(n)
)
SELECT * FROM compared WHERE snapshot_value IS DISTINCT FROM history_value
