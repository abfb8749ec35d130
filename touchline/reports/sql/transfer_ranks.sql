-- with: reports/club_players
SELECT player_code, element_type, net_transfers, rank() OVER in_position AS group_rank
FROM club_players
WINDOW in_position AS (PARTITION BY element_type ORDER BY net_transfers DESC NULLS FIRST)
