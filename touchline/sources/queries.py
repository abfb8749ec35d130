"""Table setup, fetching and SQL over a dataset folder. Fetches replay recorded responses."""

from pyspark.sql import DataFrame, SparkSession

from touchline.rules import LAST_PLAYED_WEEK, RECENT_START_WEEK
from touchline.schemas import (
    FIXTURE_RESPONSES,
    FIXTURES,
    HISTORY_RESPONSES,
    SNAPSHOT_RESPONSES,
    TEAMS,
)
from touchline.session import run_concurrently, scratch_folder
from touchline.sources.dataset import Dataset
from touchline.sources.fetch import Fetcher, summarise_responses
from touchline.sources.store import Store, run_sql
from touchline.sources.transport import RecordedTransport

CLUB_POINTS_BY_VENUE_SQL = """
WITH appearances AS (
    SELECT h.player_code, h.fixture_code, h.was_home, h.points
    FROM player_histories h
    JOIN fixtures f ON f.code = h.fixture_code
    WHERE h.minutes_played > 0 AND f.event BETWEEN :first_event AND :last_event
),
totals AS (
    SELECT p.team_id, a.was_home,
           count(DISTINCT a.player_code) AS players,
           count(DISTINCT a.fixture_code) AS matches,
           sum(a.points) AS points
    FROM appearances a
    JOIN player_current_status p ON p.code = a.player_code
    GROUP BY p.team_id, a.was_home
)
SELECT team_id, was_home, short_name, players, matches, points
FROM totals
JOIN teams ON teams.id = totals.team_id
"""


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, populate two tables, rerun table creation and describe the columns."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, scratch_folder(spark, "store"))
    store.create_tables()
    run_concurrently(
        spark, lambda t: store.table(t).replace(dataset.read(t)), (TEAMS, FIXTURES)
    )
    store.create_tables()
    return store.describe()


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query each club's recent home and away points using SQL with named parameters."""
    parameters = {"first_event": RECENT_START_WEEK, "last_event": LAST_PLAYED_WEEK}
    return run_sql(Dataset(spark, data_dir), CLUB_POINTS_BY_VENUE_SQL, parameters)


def fetch_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and land each league's snapshot; return one summary row per request."""
    recorded = Dataset(spark, data_dir).read(SNAPSHOT_RESPONSES)
    return summarise_responses(
        _build_fetcher(recorded, "league_id").snapshots(recorded), "league_id"
    )


def fetch_gameweek_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and land fixtures for each league and gameweek; return one summary row per request."""
    recorded = Dataset(spark, data_dir).read(FIXTURE_RESPONSES)
    key = ("league_id", "gameweek")
    return summarise_responses(_build_fetcher(recorded, *key).fixtures(recorded), *key)


def fetch_player_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and land each stored player's history; return one summary row per request."""
    dataset = Dataset(spark, data_dir)
    fetcher = _build_fetcher(dataset.read(HISTORY_RESPONSES), "player_id")
    return summarise_responses(fetcher.histories(dataset.players), "player_id")


def _build_fetcher(recorded: DataFrame, *key: str) -> Fetcher:
    spark = recorded.sparkSession
    landing = Dataset(spark, scratch_folder(spark, "landing"))
    return Fetcher(RecordedTransport(recorded, key), landing, run_id="recorded")
