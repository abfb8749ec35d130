-- with: feeds/landed_items
SELECT table_name, pull_id, coalesce(i.record_key, 'null') AS record_key,
       if(i.record_key IS NULL, 'null_key', 'repeated_key') AS violation, count(*) AS records
FROM landed_items i
GROUP BY table_name, pull_id, i.record_key
HAVING i.record_key IS NULL OR count(*) > 1
