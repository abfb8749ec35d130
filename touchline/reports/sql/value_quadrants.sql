-- with: reports/player_values
WITH placed AS (
    SELECT player_code, element_type,
           round(season_hundredths) AS season, round(recent_hundredths) AS recent,
           season > median(season) OVER (PARTITION BY element_type) AS high_season,
           recent > median(recent) OVER (PARTITION BY element_type) AS high_recent
    FROM player_values
)
SELECT player_code, element_type, season / 100 AS season_value, recent / 100 AS recent_value,
       CASE WHEN high_season AND high_recent THEN 'bargain'
            WHEN high_recent THEN 'rising'
            WHEN high_season THEN 'fading'
            ELSE 'poor' END AS quadrant
FROM placed
