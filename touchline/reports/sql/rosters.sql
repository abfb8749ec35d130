SELECT player_code, first_name, second_name, short_name, total_points FROM {{reports/club_players}}
