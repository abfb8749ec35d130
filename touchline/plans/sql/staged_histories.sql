SELECT * EXCLUDE (created_at, updated_at) FROM player_histories WHERE false
UNION ALL BY NAME
SELECT * EXCLUDE (missed) FROM {{feeds/history_rows}} WHERE missed IS NULL
