SELECT * FROM {{feeds/player_rows}}
