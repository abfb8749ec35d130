-- with: feeds/landed_arrays
-- One row per array item; record_key is null unless every key field is an integer.
WITH items AS (
    SELECT * EXCLUDE (items, body_fault), unnest(items) AS item,
           generate_subscripts(items, 1) - 1 AS position
    FROM landed_arrays
),
keyed AS (
    SELECT *, CASE feed WHEN 'teams' THEN item ->> 'id'
                        WHEN 'history' THEN (item ->> 'element') || ':' || (item ->> 'fixture')
                        ELSE item ->> 'code' END AS key_text
    FROM items
)
SELECT * EXCLUDE (key_text),
       CASE WHEN regexp_full_match(key_text, '-?\d+(:-?\d+)?') THEN key_text END AS record_key
FROM keyed
