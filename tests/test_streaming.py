"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, rand, timestamp_seconds

from tests.building import (
    at,
    create_dataframe,
    build_response,
    response,
    squads,
    create_store,
    values,
)
from tests.comparing import assert_same_rows, run_in_duckdb
from touchline.crosscheck import duckdb_sql
from touchline.feeds.payloads import FIXTURE_FEED, PLAYER_FEED
from touchline.plans import queries as batch
from touchline.schemas import FIXTURES, HISTORY_RESPONSES, SQUAD_PICKS
from touchline.sources.dataset import Dataset
from touchline.sources.versioned import VersionedTable
from touchline.streaming import queries
from touchline.streaming.alerts import PlayerAlerts
from touchline.streaming.health import FeedHealth
from touchline.streaming.ownership import LiveOwnership
from touchline.streaming.refresh import start_refresh
from touchline.streaming.replay import replay
from touchline.streaming.runner import StreamRunner


@pytest.fixture
def runner(spark, tmp_path) -> StreamRunner:
    return StreamRunner(Dataset(spark, f"{tmp_path}/landing"), f"{tmp_path}/checkpoint")


def land_rows(runner: StreamRunner, table, df) -> None:
    runner.landing.append(table, df.coalesce(1))


def crash_after_writes(job, runner: StreamRunner, num_writes: int, monkeypatch) -> None:
    """Run a job for `num_writes` table writes, then fail before the micro-batch commits."""
    original_add = VersionedTable.add
    completed_writes = []

    def add_then_fail(*args):
        completed_writes.append(original_add(*args))
        if len(completed_writes) == num_writes:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "add", add_then_fail)
        job.start(runner).awaitTermination()


def test_refresh_handles_late_tied_and_invalid_pulls_across_restarts(
    spark, runner, tmp_path
):
    store = create_store(
        spark, tmp_path, {FIXTURES: [{"code": n, "event": 9} for n in range(1, 99)]}
    )
    batches = [
        [build_response(FIXTURE_FEED, 5, {"event": 31}, response_id=20)],
        [
            build_response(FIXTURE_FEED, 5, {"event": 32}, response_id=30),
            build_response(FIXTURE_FEED, 9, {}, {}),
        ],
        [
            build_response(FIXTURE_FEED, 5, {"event": 33}, response_id=25),
            build_response(FIXTURE_FEED, 4, {}),
        ],
    ]
    for responses in batches:
        land_rows(
            runner,
            FIXTURE_FEED.responses,
            create_dataframe(spark, FIXTURE_FEED.responses, responses),
        )
        start_refresh(runner, store, FIXTURE_FEED).awaitTermination()

    expected = [(1, 32, at(0), at(5)), *[(n, 9, at(0), at(0)) for n in range(2, 99)]]
    assert values(store.fixtures, "code event created_at updated_at") == expected
    assert values(store.rejected_pulls(FIXTURES), "reason") == [("repeated_key",)]
    table = store.table(FIXTURES)
    assert (
        values(table.read_versions(*table.live_versions()[:-1]), "code") == [(1,)] * 2
    )


@pytest.mark.parametrize(
    ("job_type", "table", "query"),
    [
        (LiveOwnership, SQUAD_PICKS, queries.stream_live_ownership),
        (FeedHealth, HISTORY_RESPONSES, queries.stream_feed_health),
    ],
)
def test_result_is_independent_of_arrival_order(
    spark, odd, tmp_path, job_type, table, query
):
    randomized_df = odd.read(table).withColumn(
        "arrival", timestamp_seconds(rand(1) * 1e6)
    )
    job = job_type(spark, f"{tmp_path}/output")
    replay(randomized_df.checkpoint(), table, job.start, str(tmp_path), waves=4)
    assert_same_rows(job.read(), run_in_duckdb(duckdb_sql(query), odd.folder))


def test_responses_are_deduplicated_across_batches_and_crashes(
    spark, runner, tmp_path, monkeypatch
):
    first_batch = [response("é", 0.5, landed_at=at(2))] * 3000 + [response(None, 0.75)]
    land_rows(
        runner,
        HISTORY_RESPONSES,
        create_dataframe(spark, HISTORY_RESPONSES, first_batch),
    )
    job = FeedHealth(spark, f"{tmp_path}/output")
    crash_after_writes(job, runner, 1, monkeypatch)
    job.start(runner).awaitTermination()
    assert values(job.read()) == [(1, at(0), 2, 1, 1, 2, at(2))]

    second_batch = [*first_batch[-2:], response("new", 0.25), response("new", 30)]
    land_rows(
        runner,
        HISTORY_RESPONSES,
        create_dataframe(spark, HISTORY_RESPONSES, second_batch),
    )
    stream = job.start(runner)
    stream.awaitTermination()
    assert values(job.read()) == [
        (1, at(0), 3, 1, 1, 5, at(2)),
        (1, at(30), 1, 0, 0, 3, at(30)),
    ]
    assert stream.lastProgress.stateOperators == []


@pytest.mark.parametrize("writes", [1, 2])
def test_owners_are_counted_exactly_once_after_crash(
    spark, runner, tmp_path, monkeypatch, writes
):
    job = LiveOwnership(spark, f"{tmp_path}/output")
    land_rows(runner, SQUAD_PICKS, squads(spark, {1: [7, 7, 8], 2: [7]}))
    job.start(runner).awaitTermination()

    changes = squads(spark, {1: [None, 7, 9], 3: [9]}).withColumn(
        "saved_at", lit(at(1))
    )
    land_rows(runner, SQUAD_PICKS, changes)
    crash_after_writes(job, runner, writes, monkeypatch)
    job.start(runner).awaitTermination()
    assert values(job.read()) == [(30, 7, 2, 2), (30, 9, 2, 2)]


@pytest.mark.parametrize("writes", [1, 2])
def test_alerts_are_emitted_exactly_once_after_crash(
    spark, runner, tmp_path, monkeypatch, writes
):
    def land_prices(*hours_and_prices) -> None:
        snapshots = [
            build_response(PLAYER_FEED, hour, {"now_cost": price}, landed_at=at(99))
            for hour, price in hours_and_prices
        ]
        land_rows(
            runner,
            PLAYER_FEED.responses,
            create_dataframe(spark, PLAYER_FEED.responses, snapshots),
        )

    job = PlayerAlerts(spark, f"{tmp_path}/output")
    land_prices((1, 50), (3, 51), (2, 70), (3, 71))
    crash_after_writes(job, runner, writes, monkeypatch)
    land_prices((3, 72), (4, 50))
    job.start(runner).awaitTermination()
    assert values(job.read()) == [
        (1, at(3), "price", 50, 51),
        (1, at(4), "price", 51, 50),
    ]


def test_new_checkpoint_is_not_treated_as_retry(spark, runner, tmp_path):
    job = LiveOwnership(spark, f"{tmp_path}/output")
    land_rows(runner, SQUAD_PICKS, squads(spark, {1: [7]}))
    job.start(runner).awaitTermination()
    land_rows(runner, SQUAD_PICKS, squads(spark, {2: [7]}))
    job.start(
        StreamRunner(runner.landing, f"{tmp_path}/new-checkpoint")
    ).awaitTermination()
    assert values(job.read()) == [(30, 7, 2, 2)]
