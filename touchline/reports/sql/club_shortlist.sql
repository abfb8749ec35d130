-- with: reports/easiest_clubs
SELECT * FROM easiest_clubs
UNION ALL
SELECT 'all_three', team, short_name FROM easiest_clubs
GROUP BY team, short_name HAVING count(*) = 3
UNION ALL
SELECT 'next_3_and_5', team, short_name FROM easiest_clubs WHERE shortlist <> 'this_week'
GROUP BY team, short_name HAVING count(*) = 2
