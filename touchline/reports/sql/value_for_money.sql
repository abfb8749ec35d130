-- with: reports/followed_players
SELECT player_code, first_name, second_name, short_name AS team_short_name,
       round((point_per_game * 10000)::BIGINT / (100 * nullif(now_cost, 0))) / 100
           AS points_per_game_per_million_pound_season,
       round(mean_hundredths / nullif(now_cost, 0)) / 100
           AS points_per_game_per_million_pound_last_five,
       total_points
FROM followed_players
