-- with: reports/appearances
SELECT element_type, difficulty, was_home, count(*) AS appearances,
       count(DISTINCT player_code) AS players, avg(points) AS mean_points,
       median(points) AS median_points, avg(if(cs > 0, 1, 0)) AS clean_sheet_rate
FROM appearances WHERE difficulty IS NOT NULL GROUP BY ALL
