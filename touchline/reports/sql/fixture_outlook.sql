-- with: reports/difficulty_lookahead
SELECT week, short_name, team, difficulty, avg_diff_next_3_weeks, avg_diff_next_5_weeks
FROM difficulty_lookahead JOIN teams ON id = team AND week = 31
