SELECT * FROM {{reports/rosters}} WHERE short_name IN ('VYR', 'QEL') AND total_points >= 30
