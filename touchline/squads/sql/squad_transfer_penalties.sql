-- with: squads/final_picks
WITH weeks AS (
    SELECT squad_id, event, list(DISTINCT player_code) AS held FROM final_picks GROUP BY ALL
),
compared AS (
    SELECT *, lag(event) OVER season AS previous_event,
           coalesce(lag(held) OVER season, held) AS before
    FROM weeks WINDOW season AS (PARTITION BY squad_id ORDER BY event)
)
SELECT squad_id, event, previous_event,
       len(held) - len(list_intersect(held, before)) AS players_in,
       len(before) - len(list_intersect(held, before)) AS players_out,
       4 * greatest(players_in - 1, 0) AS penalty
FROM compared
