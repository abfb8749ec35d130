-- with: squads/squad_gameweek_points
-- with: squads/squad_transfer_penalties
WITH weekly AS (
    SELECT squad_id, event, points - penalty AS net
    FROM squad_gameweek_points JOIN squad_transfer_penalties USING (squad_id, event)
    WHERE event <= 29
),
running AS (
    SELECT event, squad_id, coalesce(net, 0) AS week_points,
           sum(week_points) OVER (PARTITION BY squad_id ORDER BY event)::BIGINT AS total_points
    FROM (SELECT squad_id, min(event) AS joined FROM weekly GROUP BY ALL)
    JOIN (SELECT DISTINCT event FROM weekly) ON event >= joined
    LEFT JOIN weekly USING (squad_id, event)
)
SELECT *, rank() OVER (PARTITION BY event ORDER BY total_points DESC) AS overall_rank FROM running
