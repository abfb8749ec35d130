-- with: reports/club_players
SELECT player_code, player_type, format('{:,}', net_transfers) AS formatted_net_transfers,
       CASE element_type WHEN 1 THEN 'rgb(102, 204, 255)' WHEN 2 THEN 'rgb(204, 255, 204)'
                         WHEN 3 THEN 'rgb(255, 255, 204)' ELSE 'rgb(255, 204, 255)'
       END AS cell_color
FROM club_players
