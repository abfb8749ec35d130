-- with: reports/appearances
WITH conceded AS (
    SELECT opponent_id, element_type, count(DISTINCT fixture_code) AS matches,
           sum(points)::BIGINT AS points
    FROM appearances WHERE opponent_id IS NOT NULL GROUP BY ALL
)
SELECT *, round(100 * points / matches) / 100 AS points_per_match,
       rank() OVER (PARTITION BY element_type ORDER BY points_per_match DESC) AS softness_rank
FROM conceded
