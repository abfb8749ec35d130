SELECT DISTINCT team, week, difficulty FROM {{reports/fixture_sides}}
WHERE team IS NOT NULL AND week IS NOT NULL
