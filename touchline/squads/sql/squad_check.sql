-- with: squads/final_picks
WITH priced AS (
    SELECT squad_id, event, code, now_cost,
           count(team_id) OVER (PARTITION BY squad_id, event, team_id) AS from_club
    FROM final_picks LEFT JOIN player_current_status ON code = player_code
)
SELECT squad_id, event, count(*) AS players, count(*) - count(code) AS unknown_players,
       coalesce(sum(now_cost), 0)::BIGINT AS total_cost, total_cost <= 1000 AS within_budget,
       max(from_club) AS largest_club_count, largest_club_count <= 3 AS within_club_cap
FROM priced GROUP BY squad_id, event
