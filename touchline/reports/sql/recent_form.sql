SELECT player_code, mean_hundredths / 100 AS avg_points, recent_points AS last_5_total_points,
       recent_minutes
FROM {{reports/player_form}}
