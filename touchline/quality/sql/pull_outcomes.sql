-- with: feeds/history_rows
WITH faults AS (
    SELECT table_name, pull_id, verdict AS reason, response_id FROM response_verdicts
    WHERE verdict <> 'sound'
    UNION ALL
    SELECT table_name, pull_id, 'repeated_key', max(response_id) FROM sound_items
    WHERE feed <> 'history' GROUP BY table_name, pull_id, record_key HAVING count(*) > 1
    UNION ALL
    SELECT 'player_histories', pull_id, 'repeated_key', max(response_id) FROM history_rows
    WHERE missed IS NULL GROUP BY pull_id, player_code, fixture_code HAVING count(*) > 1
    UNION ALL
    SELECT 'player_histories', pull_id, 'unknown_' || missed, response_id FROM history_rows
    WHERE missed IS NOT NULL
),
pulls AS (
    SELECT table_name, pull_id, league_id, max(fetched_at) AS fetched_at
    FROM landed_arrays GROUP BY ALL
)
SELECT * FROM pulls LEFT JOIN faults USING (table_name, pull_id)
QUALIFY row_number()
    OVER (PARTITION BY table_name, pull_id, league_id ORDER BY response_id, reason) = 1
