"""Test that a streaming history refresh does not shuffle stored rows of unaffected players."""

from tests.building import values
from tests.traffic.measuring import FETCHED_PLAYERS, MATCHES, STORED_ROWS, traffic
from touchline.operators import joins
from touchline.streaming.queries import stream_refresh_histories


def test_micro_batches_do_not_shuffle_stored_table(spark, league, large_batches):
    with traffic(spark) as metrics:
        histories = stream_refresh_histories(spark, league.folder)
    assert values(histories.groupBy("bps").count()) == [
        (50, FETCHED_PLAYERS * (MATCHES + 1)),
        (None, STORED_ROWS - FETCHED_PLAYERS * MATCHES),
    ]
    assert metrics.shuffled_rows < STORED_ROWS


def test_saturated_bloom_filter_handles_null_and_duplicate_keys(
    spark, large_batches, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 2)
    matched = [(n, 1) for n in range(0, 200, 3)]
    unmatched = [
        (n, m)
        for n in [*range(200), None]
        for m in (1, 2, None)
        if (n, m) not in matched
    ]
    df = spark.createDataFrame(2 * (matched + unmatched), "a bigint, b bigint")
    keys = spark.createDataFrame([*matched, *matched, (None, 1), (0, None)], df.schema)
    for actual, expected in zip(
        joins.split_by_keys(df, keys, keys.count()), (matched, unmatched)
    ):
        assert values(actual) == [row for row in expected for _ in range(2)]
