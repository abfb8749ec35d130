"""Entry points for running the data quality checks on a dataset folder."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from touchline.feeds.payloads import FEEDS, Feed
from touchline.quality import responses, tables
from touchline.schemas import HISTORY_RESPONSES, SNAPSHOT_RESPONSES
from touchline.session import run_concurrently, scratch_folder
from touchline.sources.dataset import Dataset


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result per response and target table; quarantine invalid responses."""
    results = _check_all_feeds(Dataset(spark, data_dir), responses.verdicts)
    return responses.quarantine(results, scratch_folder(spark, "quarantine")).select(
        "table_name", "response_id", "pull_id", "verdict", "records"
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in every incoming pull."""
    return _check_all_feeds(Dataset(spark, data_dir), responses.key_violations)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed field, its JSON type and when it was first seen."""
    return _check_all_feeds(Dataset(spark, data_dir), responses.field_profile)


def unresolved_history_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids in history pulls that cannot be resolved against the stored tables."""
    dataset = Dataset(spark, data_dir)
    return responses.find_unresolved_history_ids(
        dataset.responses(HISTORY_RESPONSES),
        dataset.players,
        dataset.fixtures,
        dataset.teams,
    )


def pull_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each table's load would accept each pull, with any rejection reason."""
    dataset = Dataset(spark, data_dir)
    return _check_all_feeds(dataset, partial(responses.pull_outcomes, tables=dataset))


def league_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each league's data lags the feed because of rejected pulls."""
    return responses.compute_league_freshness(pull_outcomes(spark, data_dir))


def departed_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored players who no longer appear in the feed."""
    dataset = Dataset(spark, data_dir)
    return responses.find_departed_players(
        dataset.responses(SNAPSHOT_RESPONSES), dataset.players
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key violations between the stored tables."""
    return tables.find_foreign_key_violations(Dataset(spark, data_dir))


def stale_history_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose history rows have a different gameweek from the fixture."""
    dataset = Dataset(spark, data_dir)
    return tables.find_stale_history_events(dataset.histories, dataset.fixtures)


def reconcile_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find season totals that differ from the sum of the player's match rows."""
    dataset = Dataset(spark, data_dir)
    return tables.find_season_total_mismatches(dataset.players, dataset.histories)


def _check_all_feeds(
    dataset: Dataset, check: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    def check_feed(feed: Feed) -> DataFrame:
        return check(dataset.responses(feed.responses), feed)

    return reduce(
        DataFrame.unionByName, run_concurrently(dataset.spark, check_feed, FEEDS)
    )
