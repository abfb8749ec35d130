-- with: reports/player_values
WITH points AS (
    SELECT element_type, season_hundredths / 100 AS x, recent_hundredths / 100 AS y
    FROM player_values
)
SELECT element_type, count(*) AS players,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM points GROUP BY element_type
