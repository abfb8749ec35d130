"""Queries that replay a dataset through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from touchline.feeds.payloads import FIXTURE_FEED, HISTORY_FEED, PLAYER_FEED, Feed
from touchline.schemas import HISTORY_RESPONSES, SNAPSHOT_RESPONSES, SQUAD_PICKS, Table
from touchline.session import scratch_folder
from touchline.sources.dataset import Dataset
from touchline.sources.store import Store
from touchline.streaming.alerts import PlayerAlerts
from touchline.streaming.health import FeedHealth
from touchline.streaming.ownership import LiveOwnership
from touchline.streaming.refresh import start_refresh
from touchline.streaming.replay import with_arrival_time, with_pull_arrival_time, replay


def stream_refresh_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshots into the player table and return it."""
    return _run_streaming_refresh(Dataset(spark, data_dir), PLAYER_FEED)


def stream_refresh_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all gameweek documents into the fixture table and return it."""
    return _run_streaming_refresh(Dataset(spark, data_dir), FIXTURE_FEED)


def stream_refresh_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all per-player documents into the match history table and return it."""
    return _run_streaming_refresh(Dataset(spark, data_dir), HISTORY_FEED)


def stream_player_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshots in arrival order and return the price, club and availability alerts."""
    return _run_streaming_job(
        PlayerAlerts, Dataset(spark, data_dir), SNAPSHOT_RESPONSES, "landed_at"
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of failed and late per-player fetches by league and hour."""
    return _run_streaming_job(
        FeedHealth, Dataset(spark, data_dir), HISTORY_RESPONSES, "landed_at"
    )


def stream_live_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all picks and return owner and starter counts per gameweek and player."""
    return _run_streaming_job(
        LiveOwnership, Dataset(spark, data_dir), SQUAD_PICKS, "saved_at"
    )


def _run_streaming_refresh(dataset: Dataset, feed: Feed) -> DataFrame:
    store = Store.working_copy(dataset)
    replay(
        with_pull_arrival_time(dataset.read(feed.responses)),
        feed.responses,
        lambda runner: start_refresh(runner, store, feed),
        scratch_folder(dataset.spark, "replay"),
    )
    last_seen_at = coalesce("last_seen_at", "updated_at").alias("last_seen_at")
    return store.read_with_marks(feed.table).select(*feed.table.columns, last_seen_at)


def _run_streaming_job(
    job_class: type, dataset: Dataset, table: Table, arrival_col: str
) -> DataFrame:
    folder = scratch_folder(dataset.spark, "replay")
    job = job_class(dataset.spark, f"{folder}/output")
    replay(
        with_arrival_time(dataset.read(table), arrival_col), table, job.start, folder
    )
    return job.read()
