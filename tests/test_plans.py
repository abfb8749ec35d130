"""Tests that check physical query plans for scalability problems."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, when

from tests.building import settings, values
from touchline.catalog import named_queries
from touchline.feeds.parsing import parse_responses
from touchline.feeds.payloads import HISTORY_FEED
from touchline.operators.joins import attach
from touchline.operators.partitioning import ensure_min_partitions
from touchline.reports import queries as reports

ANALYSIS_QUERIES = {
    name: query
    for name, query in named_queries().items()
    if query.__module__ in ("touchline.reports.queries", "touchline.squads.queries")
}


def get_physical_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 2000}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_no_cross_join_row_wise_udf_or_unpartitioned_window(spark, small, name):
    plan = get_physical_plan(ANALYSIS_QUERIES[name](spark, small.folder))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window \[.*\n.*Sort .*\n.*SinglePartition", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small):
    plan = get_physical_plan(reports.value_for_money(spark, small.folder))
    assert "GreaterThan(minutes_played,0), GreaterThanOrEqual(event,25)" in plan
    assert "In(short_name" in plan
    assert (
        "ReadSchema: struct<player_code:bigint,event:int,minutes_played:int,points:int>"
        in plan
    )


def test_outlook_scans_fixtures_once_with_gameweek_filter_pushed_down(spark, small):
    shortlist_df = reports.club_shortlist(spark, small.folder)
    shortlist_df.collect()
    plan = get_physical_plan(shortlist_df).partition("== Initial Plan ==")[0]
    assert plan.count("fixtures.parquet") == 1
    assert "GreaterThanOrEqual(event,31)" in plan


@pytest.mark.parametrize(
    "query", [reports.transfer_leaders, reports.starter_squad, reports.easiest_fixtures]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, small.folder))
    )


def test_verdict_filter_does_not_shuffle_or_reparse_json(small):
    parsed_df = parse_responses(small.read(HISTORY_FEED.responses), HISTORY_FEED)
    filtered_plan = get_physical_plan(parsed_df.where("verdict = 'sound'"))
    assert (
        filtered_plan.count("from_json(")
        == get_physical_plan(parsed_df).count("from_json(")
        > 0
    )
    assert "Exchange" not in filtered_plan


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        ensure_min_partitions(spark.range(99, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in get_physical_plan(
        ensure_min_partitions(spark.range(99, numPartitions=parallelism))
    )


def test_skewed_partition_is_split_when_joined_to_aggregate(spark):
    join_key = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    skewed_df = spark.range(90_000, numPartitions=8).select(
        join_key, sha1(F.hex("id")).alias("payload")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined_df = attach(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in get_physical_plan(joined_df)
    assert values(joined_df.where("key = -1").select("count").distinct()) == [(30_000,)]
