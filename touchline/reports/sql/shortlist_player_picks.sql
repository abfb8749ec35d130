-- with: reports/club_shortlist
-- with: reports/player_form
WITH clubs AS (
    SELECT team AS team_id, short_name, count(*) = 2 AS on_both_lists
    FROM club_shortlist WHERE shortlist IN ('next_3', 'next_5') GROUP BY team, short_name
)
SELECT team_id,
       row_number() OVER (
           PARTITION BY team_id ORDER BY coalesce(f.recent_points, 0) DESC, now_cost, code
       )::INT AS pick,
       short_name, on_both_lists, player_code, second_name, now_cost, recent_minutes,
       coalesce(f.recent_points, 0) AS recent_points
FROM clubs
JOIN player_current_status USING (team_id)
JOIN player_form f ON code = player_code
WHERE total_points >= 30 AND recent_minutes >= 180
QUALIFY pick <= 3
