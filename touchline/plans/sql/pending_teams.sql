SELECT * EXCLUDE (row_key, last_seen_at, rejected_pulls) FROM {{plans/loaded_teams}}
WHERE action IS NOT NULL
