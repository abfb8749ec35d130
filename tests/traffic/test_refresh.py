"""Test that a refresh shuffles the loaded rows rather than the full stored tables."""

from tests.building import values
from tests.traffic.measuring import FETCHED_PLAYERS, MATCHES, STORED_ROWS, traffic
from touchline.operators.joins import split_by_keys
from touchline.plans.queries import refresh_all_tables


def test_refresh_does_not_shuffle_stored_table(spark, league, large_batches):
    with traffic(spark) as metrics:
        summary = refresh_all_tables(spark, league.folder)
    change_counts = values(summary.where("updated > 0"), "rows_before inserted updated")
    assert change_counts == [(STORED_ROWS, FETCHED_PLAYERS, FETCHED_PLAYERS * MATCHES)]
    assert metrics.shuffled_rows < STORED_ROWS


def test_matched_rows_are_shuffled_once_into_small_partitions(spark, large_batches):
    df = spark.range(1000).selectExpr(
        "id % 10 AS player", "id AS match", "-id AS points"
    )
    keys = df.where("match < 900").select("player", "match")
    with traffic(spark) as metrics:
        matched_df, _ = split_by_keys(df, keys, 900)
        actual = values(matched_df, "match player points")
    assert actual == [(n, n % 10, -n) for n in range(900)]
    assert metrics.shuffled_rows < 2100
    assert metrics.most_rows_in_a_task < 200
