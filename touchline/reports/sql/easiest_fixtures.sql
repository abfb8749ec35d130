-- with: reports/outlook_colors
WITH measured AS (
    SELECT *,
           unnest(['difficulty', 'avg_diff_next_3_weeks', 'avg_diff_next_5_weeks']) AS sorted_by,
           unnest([difficulty, avg_diff_next_3_weeks, avg_diff_next_5_weeks]) AS value
    FROM outlook_colors
)
SELECT sorted_by,
       row_number() OVER (PARTITION BY sorted_by ORDER BY value, short_name, team)::INT AS place,
       team, * EXCLUDE (sorted_by, team, week, value)
FROM measured QUALIFY place <= 10
