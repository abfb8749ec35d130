-- with: reports/fixture_outlook
WITH measured AS (
    SELECT team, short_name, unnest(['this_week', 'next_3', 'next_5']) AS shortlist,
           unnest([difficulty, avg_diff_next_3_weeks, avg_diff_next_5_weeks]) AS value
    FROM fixture_outlook
)
SELECT shortlist, team, short_name FROM measured club
WHERE value IS NOT NULL
  AND 5 > (SELECT count(*) FROM measured easier
           WHERE easier.shortlist = club.shortlist AND easier.value < club.value)
