"""Entry points for inspecting each stage of a load on a dataset folder before running it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.feeds.parsing import extract_valid_records
from touchline.feeds.payloads import (
    FIXTURE_FEED,
    HISTORY_FEED,
    PLAYER_FEED,
    TEAM_FEED,
    Feed,
)
from touchline.feeds.rows import build_candidate_rows
from touchline.operators.partitioning import repartition_by_row_count
from touchline.plans.load import preview_load
from touchline.session import staged_records
from touchline.sources.dataset import Dataset
from touchline.sources.store import Store


def fixture_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records from all valid gameweek documents, with the source field names."""
    fields = list(FIXTURE_FEED.fields)
    responses = Dataset(spark, data_dir).responses(FIXTURE_FEED.responses)
    return extract_valid_records(responses, FIXTURE_FEED, fields).select(
        "response_id", "position", *fields
    )


def staged_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid team records as table rows."""
    return _get_staged_rows(Dataset(spark, data_dir), TEAM_FEED)


def staged_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid fixture records as table rows, with missing scores set to 0."""
    return _get_staged_rows(Dataset(spark, data_dir), FIXTURE_FEED)


def staged_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid player records as table rows, with cleaned names and exact decimals."""
    return _get_staged_rows(Dataset(spark, data_dir), PLAYER_FEED)


def staged_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid history records whose ids resolve, as table rows with codes and team names."""
    return _get_staged_rows(Dataset(spark, data_dir), HISTORY_FEED)


def pending_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team rows that a load would insert or update."""
    return _get_pending_changes(Dataset(spark, data_dir), TEAM_FEED)


def pending_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixture rows that a load would insert or update."""
    return _get_pending_changes(Dataset(spark, data_dir), FIXTURE_FEED)


def pending_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player rows that a load would insert or update."""
    return _get_pending_changes(Dataset(spark, data_dir), PLAYER_FEED)


def pending_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that a load would insert or update."""
    return _get_pending_changes(Dataset(spark, data_dir), HISTORY_FEED)


def _get_staged_rows(dataset: Dataset, feed: Feed) -> DataFrame:
    candidates = build_candidate_rows(dataset.responses(feed.responses), feed, dataset)
    valid = staged_records(candidates.where(col("fault").isNull()).drop("fault"))
    # Duplicates are rare, so deduplicating before the shuffle would only waste task memory.
    return repartition_by_row_count(
        valid, [*feed.table.key, "response_id"], valid.count()
    ).distinct()


def _get_pending_changes(dataset: Dataset, feed: Feed) -> DataFrame:
    return preview_load(
        Store.working_copy(dataset), feed, dataset.responses(feed.responses)
    )
