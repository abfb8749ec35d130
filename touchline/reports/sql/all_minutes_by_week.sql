SELECT short_name, event, second_name, sum(minutes_played)::BIGINT AS minutes_played
FROM {{reports/club_players}} JOIN player_histories USING (player_code)
GROUP BY ALL
