"""Entry points for running the load and publish jobs on a dataset folder.

The dataset is read-only: it seeds a new store in the shared folder, and the job runs on that.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchline.feeds.payloads import (
    FIXTURE_FEED,
    HISTORY_FEED,
    PLAYER_FEED,
    TEAM_FEED,
    Feed,
)
from touchline.plans.load import load
from touchline.plans.publish import publish, refresh_and_publish, count_report_rows
from touchline.plans.refresh import backfill, refresh
from touchline.session import scratch_folder
from touchline.sources.dataset import Dataset
from touchline.sources.store import Store

BACKFILL_RANGE = (date(2022, 3, 15), date(2022, 3, 16))


def load_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed snapshots and return the team table."""
    return _load_and_read_table(Dataset(spark, data_dir), TEAM_FEED)


def load_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed gameweek documents and return the fixture table."""
    return _load_and_read_table(Dataset(spark, data_dir), FIXTURE_FEED)


def load_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed snapshots and return the player table."""
    return _load_and_read_table(Dataset(spark, data_dir), PLAYER_FEED)


def load_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed per-player documents and return the match history table."""
    return _load_and_read_table(Dataset(spark, data_dir), HISTORY_FEED)


def refresh_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four loads, and summarise the changes to each table."""
    dataset = Dataset(spark, data_dir)
    return refresh(dataset, Store.working_copy(dataset)).summary()


def backfill_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill two days of responses, and return the inserted and updated rows."""
    dataset = Dataset(spark, data_dir)
    return backfill(dataset, Store.working_copy(dataset), *BACKFILL_RANGE).changes()


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standard reports, and return the row count of each."""
    return count_report_rows(
        publish(Dataset(spark, data_dir), scratch_folder(spark, "reports"))
    )


def refresh_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four loads, publish the standard reports, and return the value-for-money report."""
    dataset = Dataset(spark, data_dir)
    reports = refresh_and_publish(
        dataset, Store.working_copy(dataset), scratch_folder(spark, "reports")
    )
    return reports["value_for_money"]


def _load_and_read_table(dataset: Dataset, feed: Feed) -> DataFrame:
    store = Store.working_copy(dataset)
    load(store, feed, dataset.responses(feed.responses))
    return store.read(feed.table)
