-- with: squads/final_picks
SELECT event, player_code, count(DISTINCT squad_id) AS owners,
       count(DISTINCT squad_id) FILTER (slot BETWEEN 1 AND 11) AS starters
FROM final_picks GROUP BY ALL
