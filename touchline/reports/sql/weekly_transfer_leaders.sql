WITH ranked AS (
    SELECT event, player_code, element_type, max(transfers_balance) AS net_transfers,
           rank() OVER (PARTITION BY event, element_type ORDER BY max(transfers_balance) DESC)
               AS group_rank
    FROM player_histories JOIN player_current_status ON code = player_code
    WHERE event IS NOT NULL AND transfers_balance IS NOT NULL AND element_type IS NOT NULL
    GROUP BY event, player_code, element_type
)
SELECT now.*, before.group_rank AS previous_rank
FROM ranked now
LEFT JOIN ranked before ON before.player_code = now.player_code AND before.event = now.event - 1
WHERE now.group_rank <= 10
