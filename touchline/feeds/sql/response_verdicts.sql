-- with: feeds/landed_items
WITH field_lists(feed, kind, required, names) AS (
    VALUES
    ('teams', 'text', true, ['name', 'short_name']),
    ('teams', 'bigint', true, ['id']),
    ('teams', 'int', true, ['strength', 'strength_overall_away', 'strength_overall_home']),
    ('fixtures', 'bigint', true, ['code', 'id', 'team_h', 'team_a']),
    ('fixtures', 'int', true, ['event', 'team_h_difficulty', 'team_a_difficulty']),
    ('fixtures', 'int', false, ['team_h_score', 'team_a_score']),
    ('elements', 'text', true, ['first_name', 'second_name']),
    ('elements', 'bigint', true, ['code', 'id', 'team', 'team_code']),
    ('elements', 'int', false, ['chance_of_playing_next_round', 'chance_of_playing_this_round']),
    ('elements', 'int', true, [
        'element_type', 'now_cost', 'total_points', 'transfers_in', 'transfers_in_event',
        'transfers_out', 'transfers_out_event', 'minutes', 'goals_scored', 'assists',
        'clean_sheets', 'goals_conceded', 'own_goals', 'penalties_saved', 'penalties_missed',
        'yellow_cards', 'red_cards', 'saves', 'bonus', 'bps']),
    ('elements', 'decimal', true, [
        'ep_next', 'ep_this', 'form', 'points_per_game', 'value_form', 'value_season',
        'influence', 'creativity', 'threat', 'ict_index']),
    ('history', 'bigint', true, ['element', 'fixture', 'opponent_team']),
    ('history', 'boolean', true, ['was_home']),
    ('history', 'decimal', true, ['ict_index']),
    ('history', 'int', true, [
        'assists', 'bonus', 'bps', 'clean_sheets', 'goals_conceded', 'goals_scored', 'minutes',
        'penalties_missed', 'penalties_saved', 'saves', 'own_goals', 'selected', 'total_points',
        'transfers_in', 'transfers_out', 'transfers_balance', 'value', 'yellow_cards',
        'red_cards'])
),
texts AS (
    SELECT feed, response_id, kind, required, unnest([fields[name] FOR name IN names]) AS text
    FROM (SELECT *, try_cast(item AS MAP(VARCHAR, VARCHAR)) AS fields FROM landed_items)
    JOIN field_lists USING (feed)
),
field_faults AS (
    SELECT feed, response_id,
           bool_or(required AND text IS NULL) AS lacks_field,
           bool_or(text IS NOT NULL AND NOT CASE kind
               WHEN 'int' THEN text SIMILAR TO '-?\d+' AND try_cast(text AS INT) IS NOT NULL
               WHEN 'bigint' THEN text SIMILAR TO '-?\d+' AND try_cast(text AS BIGINT) IS NOT NULL
               WHEN 'decimal' THEN try_cast(text AS DECIMAL(12, 4)) IS NOT NULL
               WHEN 'boolean' THEN text IN ('true', 'false')
               ELSE true END) AS has_bad_value
    FROM texts GROUP BY ALL
),
key_faults AS (
    SELECT feed, response_id, count(*) > count(DISTINCT record_key) AS repeats_key
    FROM landed_items GROUP BY ALL
)
SELECT feed, table_name, response_id, pull_id, fetched_at, len(items)::INT AS records,
       CASE WHEN body_fault IS NOT NULL THEN body_fault
            WHEN lacks_field THEN 'missing_field'
            WHEN has_bad_value THEN 'bad_value'
            WHEN repeats_key THEN 'repeated_key'
            ELSE 'sound' END AS verdict
FROM landed_arrays
LEFT JOIN field_faults USING (feed, response_id)
LEFT JOIN key_faults USING (feed, response_id)
