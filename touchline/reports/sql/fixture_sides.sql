SELECT code, event AS week, is_home,
       if(is_home, h_team, a_team) AS team,
       if(is_home, a_team, h_team) AS opponent,
       if(is_home, h_team_diff, a_team_diff) AS difficulty,
       if(is_home, a_team_diff, h_team_diff) AS opponent_difficulty,
       if(is_home, h_score, a_score) AS scored,
       if(is_home, a_score, h_score) AS conceded
FROM (SELECT *, unnest([true, false]) AS is_home FROM fixtures)
