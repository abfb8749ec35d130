-- with: reports/followed_players
SELECT player_code, first_name, second_name, short_name AS team_short_name, total_points,
       recent_points AS last_5_total_points, now_cost
FROM followed_players
