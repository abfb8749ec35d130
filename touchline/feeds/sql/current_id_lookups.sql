SELECT 'player' AS kind, id, code, team_id, NULL::INT AS event,
       count(*) OVER (PARTITION BY id) AS candidates
FROM player_current_status WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, code DESC) = 1
UNION ALL
SELECT 'fixture', id, code, NULL, event, count(*) OVER (PARTITION BY id)
FROM fixtures WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, code DESC) = 1
