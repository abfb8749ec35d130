-- with: squads/final_picks
WITH owned AS (
    SELECT event, player_code, count(DISTINCT squad_id) AS owners FROM final_picks GROUP BY ALL
),
crowds AS (SELECT event, count(DISTINCT squad_id) AS squads FROM final_picks GROUP BY ALL)
SELECT now.event, now.player_code, element_type, now.owners, now.owners / squads AS ownership,
       now.owners - coalesce(before.owners, 0) AS owner_change,
       rank() OVER (PARTITION BY now.event, element_type ORDER BY now.owners DESC) AS position_rank
FROM owned now
JOIN crowds USING (event)
LEFT JOIN owned before ON before.player_code = now.player_code AND before.event = now.event - 1
LEFT JOIN player_current_status ON code = now.player_code
