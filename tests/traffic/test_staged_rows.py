"""Test that staged rows are deduplicated with bounded task sizes."""

from pyspark.sql.functions import spark_partition_id

from tests.building import values
from tests.traffic.measuring import FETCH_HOURS, FETCHED_PLAYERS, MATCHES, traffic
from touchline.feeds.payloads import HISTORY_FEED
from touchline.feeds.rows import build_candidate_rows
from touchline.plans.stages import staged_histories


def test_deduplication_task_size_is_bounded(spark, league, large_batches):
    staged_df = staged_histories(spark, league.folder)
    with traffic(spark) as metrics:
        actual = values(staged_df, "bps team opponent_team ict")
    records = range(FETCHED_PLAYERS * (MATCHES + 1))
    assert actual == [(hour, "AAA", "AAA", 2) for hour in FETCH_HOURS for _ in records]
    assert metrics.most_rows_in_a_task < 100


def test_records_parsed_in_one_task_are_read_in_bounded_partitions(
    league, short_splits
):
    responses = league.read(HISTORY_FEED.responses).coalesce(1)
    candidates = build_candidate_rows(responses, HISTORY_FEED, league).where("ict = 2")
    sizes = [
        size for _, size in values(candidates.groupBy(spark_partition_id()).count())
    ]
    assert sum(sizes) == responses.count() * (MATCHES + 1)
    assert max(sizes) <= short_splits


def test_shuffle_write_per_task_does_not_exceed_split_size(spark, league, short_splits):
    staged_df = staged_histories(spark, league.folder)
    with traffic(spark) as metrics:
        actual = values(staged_df)
    assert len(actual) == len(FETCH_HOURS) * FETCHED_PLAYERS * (MATCHES + 1)
    assert 0 < metrics.most_rows_from_a_task <= short_splits
