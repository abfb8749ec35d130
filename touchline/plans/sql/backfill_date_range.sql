WITH days AS (SELECT unnest([DATE '2022-03-15', DATE '2022-03-16']) AS day),
kept_snapshots AS (
    FROM snapshot_responses SEMI JOIN days ON make_timestamp(epoch_us(fetched_at))::DATE = day
),
kept_fixtures AS (
    FROM fixture_responses SEMI JOIN days ON make_timestamp(epoch_us(fetched_at))::DATE = day
),
kept_histories AS (
    FROM history_responses SEMI JOIN days ON make_timestamp(epoch_us(fetched_at))::DATE = day
)
SELECT * FROM (
    WITH snapshot_responses AS (FROM kept_snapshots),
    fixture_responses AS (FROM kept_fixtures),
    history_responses AS (FROM kept_histories)
    SELECT * FROM {{plans/replayed_changes}}
)
