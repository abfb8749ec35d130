SELECT code AS player_code, element_type FROM player_current_status
