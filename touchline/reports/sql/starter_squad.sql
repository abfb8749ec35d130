-- with: reports/club_players
WITH squad AS (
    SELECT player_type,
           row_number() OVER (
               PARTITION BY element_type
               ORDER BY net_transfers DESC NULLS FIRST, second_name, first_name, short_name,
                        now_cost, player_code)::INT AS pick,
           player_code, first_name, second_name, short_name, now_cost, net_transfers
    FROM club_players WHERE element_type BETWEEN 1 AND 4
    QUALIFY pick <= [2, 5, 5, 3][element_type]
)
SELECT *, sum(coalesce(now_cost, 0)) OVER ()::BIGINT AS squad_cost,
       squad_cost <= 1000 AS within_budget
FROM squad
