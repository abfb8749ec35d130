-- with: reports/fixture_sides
SELECT id AS team, short_name, count(code) AS played,
       count(*) FILTER (scored > conceded) AS won,
       count(*) FILTER (scored = conceded) AS drawn,
       count(*) FILTER (scored < conceded) AS lost,
       coalesce(sum(scored), 0)::BIGINT AS goals_for,
       coalesce(sum(conceded), 0)::BIGINT AS goals_against,
       3 * won + drawn AS league_points,
       coalesce(right(string_agg(['L', 'D', 'W'][sign(scored - conceded) + 2], ''
                                 ORDER BY week, code, is_home DESC), 5), '') AS last_five
FROM teams
LEFT JOIN fixture_sides s
    ON s.team = id AND week <= 29 AND scored IS NOT NULL AND conceded IS NOT NULL
GROUP BY id, short_name
