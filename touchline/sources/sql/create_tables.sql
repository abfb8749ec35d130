SELECT table_name, column_name, ordinal_position::INT AS position,
       CASE WHEN data_type = 'INTEGER' THEN 'int'
            WHEN data_type = 'VARCHAR' THEN 'string'
            WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            ELSE lower(data_type) END AS data_type,
       column_name IN ('code', 'player_code', 'fixture_code')
           OR (table_name = 'teams' AND column_name = 'id') AS is_key,
       CASE table_name WHEN 'teams' THEN (SELECT count(*) FROM teams)
                       WHEN 'fixtures' THEN (SELECT count(*) FROM fixtures)
                       ELSE 0 END AS row_count
FROM information_schema.columns
WHERE table_name IN ('teams', 'fixtures', 'player_current_status', 'player_histories')
