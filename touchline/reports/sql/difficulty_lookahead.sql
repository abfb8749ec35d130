-- with: reports/fixture_sides
WITH weekly AS (
    SELECT team, week,
           round(100 * sum(DISTINCT difficulty) / count(DISTINCT difficulty)) AS hundredths
    FROM fixture_sides WHERE team IS NOT NULL AND week IS NOT NULL GROUP BY ALL
),
ahead AS (
    SELECT team, week, list(hundredths) OVER (
        PARTITION BY team ORDER BY week ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM weekly
)
SELECT team, week, run[1] / 100 AS difficulty, run[2] / 100 AS next_week_diff,
       run[3] / 100 AS week_2_later_diff, run[4] / 100 AS week_3_later_diff,
       run[5] / 100 AS week_4_later_diff,
       round((run[1] + run[2] + run[3]) / 3) / 100 AS avg_diff_next_3_weeks,
       round((run[1] + run[2] + run[3] + run[4] + run[5]) / 5) / 100 AS avg_diff_next_5_weeks
FROM ahead
