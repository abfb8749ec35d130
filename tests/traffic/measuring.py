"""Helpers for collecting Spark shuffle metrics and generating a synthetic league dataset."""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tests.building import build_arrow_table, rows_to_dicts, build_response, settings
from touchline.feeds.payloads import HISTORY_FEED
from touchline.schemas import FIXTURES, HISTORIES, HISTORY_RESPONSES, PLAYERS, TEAMS
from touchline.sources.dataset import Dataset

PLAYER_COUNT = 1000
MATCHES = 20
FETCHED_PLAYERS = 10
STORED_ROWS = PLAYER_COUNT * MATCHES
FETCH_HOURS = (25, 30, 50)


@dataclass
class TrafficMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_rows_in_a_task: int = 0
    most_rows_from_a_task: int = 0


@contextmanager
def traffic(spark: SparkSession) -> Iterator[TrafficMetrics]:
    """Yield shuffle metrics for the jobs run in the block, populated on exit.

    Automatic broadcast joins are suppressed to simulate large tables; explicit hints still apply.
    """
    context = spark.sparkContext._jsc.sc()
    metrics = TrafficMetrics()
    first_stage_id = context.dagScheduler().nextStageId()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        yield metrics
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        tasks = context.statusStore().taskList(stage_id, 0, 10_000)
        for i in range(tasks.size()):
            if (task_metrics := tasks.apply(i).taskMetrics()).isDefined():
                write_metrics = task_metrics.get().shuffleWriteMetrics()
                metrics.shuffled_rows += write_metrics.recordsWritten()
                metrics.shuffled_bytes += write_metrics.bytesWritten()
                rows_read = task_metrics.get().shuffleReadMetrics().recordsRead()
                metrics.most_rows_in_a_task = max(
                    metrics.most_rows_in_a_task, rows_read
                )
                rows_written = write_metrics.recordsWritten()
                metrics.most_rows_from_a_task = max(
                    metrics.most_rows_from_a_task, rows_written
                )


def noise(seed: int, length: int) -> str:
    """Return a random hex response body that resists shuffle compression."""
    return random.Random(seed).randbytes(length // 2).hex()


def write_league(spark: SparkSession, folder) -> Dataset:
    """Write a synthetic league dataset with a large match history.

    A few players are fetched three times, with updated `bps` values and one additional match.
    """
    players = range(PLAYER_COUNT)
    matches = range(MATCHES + 1)
    history_rows = [
        (p, m, m, True, 90 * (m > 4)) for p in players for m in range(MATCHES)
    ]
    responses = [
        build_response(
            HISTORY_FEED,
            hour,
            *[{"element": p, "fixture": m, "bps": hour} for m in matches],
        )
        for hour in FETCH_HOURS
        for p in players[:: PLAYER_COUNT // FETCHED_PLAYERS]
    ]
    tables = {
        TEAMS: rows_to_dicts("id short_name", [(1, "AAA")]),
        FIXTURES: rows_to_dicts(
            "code id event h_team", [(m, m, m, m // 10) for m in matches]
        ),
        PLAYERS: rows_to_dicts("code id team_id", [(p, p, 1) for p in players]),
        HISTORIES: rows_to_dicts(
            "player_code fixture_code event was_home minutes_played", history_rows
        ),
        HISTORY_RESPONSES: [*responses, responses[0]],
    }
    for table, rows in tables.items():
        pq.write_table(build_arrow_table(table, rows), f"{folder}/{table.name}.parquet")
    return Dataset(spark, str(folder))
