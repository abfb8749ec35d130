-- with: reports/player_form
SELECT player_code, element_type,
       (point_per_game * 10000)::BIGINT / (100 * now_cost) AS season_hundredths,
       mean_hundredths / now_cost AS recent_hundredths
FROM player_current_status JOIN player_form ON code = player_code
WHERE total_points >= 30 AND now_cost > 0 AND element_type IS NOT NULL
  AND point_per_game IS NOT NULL AND mean_hundredths IS NOT NULL
