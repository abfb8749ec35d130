SELECT team, week, difficulty FROM {{reports/difficulty_lookahead}}
