-- with: squads/final_picks
WITH scored AS (
    SELECT squad_id, event, slot BETWEEN 1 AND 11 AS starts, sum(points) AS score,
           count(*) FILTER (minutes_played > 0) AS matches
    FROM final_picks LEFT JOIN player_histories USING (player_code, event)
    GROUP BY squad_id, event, slot
)
SELECT squad_id, event, count(*) FILTER (starts) AS starters,
       coalesce(sum(score) FILTER (starts), 0)::BIGINT AS points,
       coalesce(sum(score) FILTER (NOT starts), 0)::BIGINT AS bench_points,
       count(*) FILTER (starts AND matches = 0) AS idle_starters
FROM scored GROUP BY ALL
