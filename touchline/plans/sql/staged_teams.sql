SELECT * FROM {{feeds/team_rows}}
