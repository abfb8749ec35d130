-- with: feeds/player_rows
WITH latest AS (
    SELECT code AS player_code, element_type,
           transfers_in_event AS legacy_transfers_out,
           transfers_out AS legacy_transfers_in_event,
           transfers_in::BIGINT - transfers_out AS net_transfers,
           transfers_in::BIGINT - transfers_in_event AS legacy_net_transfers
    FROM player_rows
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT *,
       rank() OVER (PARTITION BY element_type ORDER BY net_transfers DESC) AS group_rank,
       rank() OVER (PARTITION BY element_type ORDER BY legacy_net_transfers DESC) AS legacy_rank
FROM latest
