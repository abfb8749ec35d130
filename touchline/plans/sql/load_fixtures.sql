SELECT * EXCLUDE (row_key, last_seen_at, action, rejected_pulls) FROM {{plans/loaded_fixtures}}
