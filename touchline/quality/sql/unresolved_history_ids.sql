-- with: feeds/history_fields
-- with: feeds/current_id_lookups
WITH misses AS (
    SELECT 'player' AS lookup, element AS missing_id, pull_id, fetched_at
    FROM history_fields ANTI JOIN player_current_status ON element = id
    UNION ALL
    SELECT 'fixture', fixture, pull_id, fetched_at
    FROM history_fields ANTI JOIN fixtures ON fixture = id
    UNION ALL
    SELECT 'opponent', opponent, pull_id, fetched_at
    FROM history_fields ANTI JOIN teams ON opponent = id
    UNION ALL
    SELECT 'club', element, pull_id, fetched_at
    FROM history_fields
    JOIN current_id_lookups p ON p.kind = 'player' AND p.id = element
    ANTI JOIN teams ON teams.id = p.team_id
)
SELECT lookup, missing_id, count(*) AS records, count(DISTINCT pull_id) AS pulls,
       min(fetched_at) AS first_fetched_at
FROM misses GROUP BY ALL
