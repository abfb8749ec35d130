"""Test that a history load shuffles the loaded rows rather than the full stored table."""

from pyspark.sql.functions import spark_partition_id

from tests.building import at, values
from tests.traffic.measuring import FETCHED_PLAYERS, MATCHES, STORED_ROWS, traffic
from touchline.plans.queries import load_histories
from touchline.session import staging


def test_load_does_not_shuffle_stored_table(spark, league, large_batches):
    with traffic(spark) as metrics:
        histories = load_histories(spark, league.folder)
    assert values(histories.groupBy("created_at", "updated_at").count()) == [
        (at(0), at(0), STORED_ROWS - FETCHED_PLAYERS * MATCHES),
        (at(0), at(50), FETCHED_PLAYERS * MATCHES),
        (at(25), at(50), FETCHED_PLAYERS),
    ]
    assert metrics.shuffled_rows < STORED_ROWS


def test_staged_data_is_read_in_bounded_partitions(spark, short_splits):
    with staging(spark, "load") as stage:
        staged_df = stage(spark.range(500, numPartitions=1))
        sizes = [
            size for _, size in values(staged_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(sizes) == 500
    assert max(sizes) <= short_splits
