"""Check that results can be recomputed after executors lose shuffle output and cached blocks."""

import pytest

from touchline.catalog import named_queries


def simulate_executor_loss(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize(
    "name",
    ["pending_players", "manager_leaderboard", "similar_players", "best_free_transfer"],
)
def test_result_is_unchanged_after_executor_loss(spark, odd, name):
    result_df = named_queries()[name](spark, odd.folder)
    rows_before = sorted(map(repr, result_df.collect()))
    simulate_executor_loss(spark)
    assert sorted(map(repr, result_df.collect())) == rows_before != []
