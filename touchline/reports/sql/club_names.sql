SELECT id AS team, short_name FROM teams
