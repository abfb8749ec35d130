SELECT * FROM player_histories WHERE event >= 25 AND minutes_played > 0
