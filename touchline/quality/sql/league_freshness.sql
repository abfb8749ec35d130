-- with: quality/pull_outcomes
SELECT table_name, league_id, count(*) AS pulls, count(reason) AS refused,
       max(fetched_at) AS last_fetched_at,
       epoch(last_fetched_at - max(fetched_at) FILTER (reason IS NULL)) / 3600 AS hours_behind
FROM pull_outcomes GROUP BY table_name, league_id
