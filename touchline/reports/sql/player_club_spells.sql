-- with: reports/fixture_sides
WITH matches AS (
    SELECT player_code, week, code, s.team AS team_id, points,
           s.team IS DISTINCT FROM lag(s.team) OVER (PARTITION BY player_code ORDER BY week, code)
               AS moved
    FROM player_histories JOIN fixture_sides s ON code = fixture_code AND is_home = was_home
    WHERE s.team IS NOT NULL AND week IS NOT NULL
),
numbered AS (
    SELECT *, sum(moved::INT) OVER (PARTITION BY player_code ORDER BY week, code)::INT AS spell_no
    FROM matches
)
SELECT player_code, spell_no, team_id, min(week) AS first_event, max(week) AS last_event,
       count(*) AS matches, coalesce(sum(points), 0)::BIGINT AS points
FROM numbered GROUP BY ALL
