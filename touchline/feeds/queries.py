"""Lookup, change log and archive queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.feeds import changes
from touchline.feeds.archive import HistoryArchive
from touchline.feeds.lookups import build_id_lookups
from touchline.feeds.parsing import deduplicate_stored_responses
from touchline.schemas import FIXTURE_RESPONSES, HISTORY_RESPONSES, SNAPSHOT_RESPONSES
from touchline.session import scratch_folder
from touchline.sources.dataset import Dataset
from touchline.sources.json_files import read_json_responses, write_json_responses
from touchline.sources.versioned import VersionedTable


def current_id_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mappings from season-scoped player and fixture ids to stable codes."""
    dataset = Dataset(spark, data_dir)
    return build_id_lookups(dataset.players, dataset.fixtures)


def player_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to each player's tracked fields between consecutive snapshots."""
    return changes.player_field_changes(
        Dataset(spark, data_dir).responses(SNAPSHOT_RESPONSES)
    )


def player_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table of each player's club, position and price."""
    periods = changes.player_periods(
        Dataset(spark, data_dir).responses(SNAPSHOT_RESPONSES)
    )
    table = VersionedTable(spark, scratch_folder(spark, "player-periods"))
    table.replace(periods)
    return table.read()


def fixture_reschedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each time a fixture was rescheduled to another gameweek."""
    dataset = Dataset(spark, data_dir)
    return changes.fixture_reschedules(
        dataset.responses(FIXTURE_RESPONSES), dataset.fixtures
    )


def late_score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored points that the feed later corrected, with the number of squads affected."""
    dataset = Dataset(spark, data_dir)
    return changes.late_score_corrections(
        dataset.responses(HISTORY_RESPONSES),
        dataset.histories,
        dataset.players,
        dataset.fixtures,
        dataset.picks,
    )


def legacy_transfer_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare transfer rankings with and without the legacy loader's two swapped fields."""
    return changes.legacy_transfer_mapping(
        Dataset(spark, data_dir).responses(SNAPSHOT_RESPONSES)
    )


def archive_history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write history responses as JSON files, archive their records, and return the main columns."""
    scratch_dir = scratch_folder(spark, "history-archive")
    responses = deduplicate_stored_responses(
        Dataset(spark, data_dir).read(HISTORY_RESPONSES)
    )
    write_json_responses(responses, f"{scratch_dir}/landed")
    archive = HistoryArchive(spark, f"{scratch_dir}/records")
    archive.write(
        read_json_responses(spark, f"{scratch_dir}/landed", HISTORY_RESPONSES)
    )
    return archive.read().select(
        "response_id",
        "position",
        "fetch_date",
        "element",
        "fixture",
        "opponent_team",
        "was_home",
        "minutes",
        "total_points",
        "value",
        "ict_index",
        "ict",
    )
