-- with: reports/transfer_ranks
-- with: reports/market_labels
SELECT player_code, p.player_type, first_name, second_name, short_name, value_form, value_season,
       total_points, now_cost, p.net_transfers, group_rank, formatted_net_transfers, cell_color
FROM club_players p JOIN transfer_ranks USING (player_code) JOIN market_labels USING (player_code)
WHERE group_rank <= 10
