-- Applies `incoming` to `stored`. Both have a row_key, which is null where an id is unresolved;
-- `judged` holds the verdicts on the responses.
WITH refused AS (
    SELECT pull_id FROM judged WHERE verdict <> 'sound'
    UNION
    SELECT pull_id FROM incoming GROUP BY pull_id, row_key HAVING count(*) > 1 OR row_key IS NULL
),
timeline AS (
    SELECT *, updated_at AS fetched_at FROM stored
    UNION ALL BY NAME
    SELECT * EXCLUDE (pull_id) FROM incoming i
    WHERE pull_id NOT IN (FROM refused)
      AND NOT EXISTS (FROM stored s WHERE s.row_key = i.row_key AND s.updated_at >= i.fetched_at)
),
packed AS (
    SELECT *, row(*COLUMNS(* EXCLUDE (created_at, updated_at, fetched_at, response_id))) AS data
    FROM timeline
),
compared AS (
    SELECT * EXCLUDE (data), data IS DISTINCT FROM
           lag(data) OVER (PARTITION BY row_key ORDER BY fetched_at, response_id) AS differs
    FROM packed
),
audited AS (
    SELECT row_key, coalesce(min(created_at), min(fetched_at)) AS created_at,
           max(fetched_at) FILTER (differs) AS updated_at, max(fetched_at) AS last_seen_at,
           CASE WHEN count(compared.updated_at) = 0 THEN 'insert'
                WHEN count(*) FILTER (differs) > 1 THEN 'update' END AS action,
           (SELECT count(*) FROM refused) AS rejected_pulls
    FROM compared GROUP BY row_key
)
SELECT compared.* EXCLUDE (created_at, updated_at, fetched_at, response_id, differs, row_key),
       audited.*
FROM compared JOIN audited USING (row_key)
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY fetched_at DESC, response_id DESC) = 1
