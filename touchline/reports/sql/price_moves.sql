WITH weekly AS (
    SELECT * FROM player_histories WHERE event IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_code, event ORDER BY fixture_code DESC) = 1
)
SELECT player_code, event, lag(event) OVER season AS previous_event,
       lag(price) OVER season AS old_price, price AS new_price,
       lag(transfers_balance) OVER season AS previous_balance,
       price::BIGINT - first_value(price) OVER season AS change_since_start
FROM weekly
WINDOW season AS (PARTITION BY player_code ORDER BY event)
QUALIFY old_price <> new_price
