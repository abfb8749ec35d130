-- with: reports/fixture_sides
SELECT team, week, short_name, count(code) AS matches, count(*) FILTER (is_home) AS home_matches,
       CASE matches WHEN 0 THEN 'blank' WHEN 2 THEN 'double' ELSE 'crowded' END AS kind
FROM (SELECT id AS team, short_name, unnest(range(1, 39))::INT AS week FROM teams)
LEFT JOIN fixture_sides USING (team, week)
GROUP BY team, week, short_name HAVING matches <> 1
