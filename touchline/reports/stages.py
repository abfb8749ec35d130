"""Intermediate report views over a dataset folder, exposed for ad hoc analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.reports import fixtures, market, minutes, players, value
from touchline.reports.queries import fixture_outlook
from touchline.reports.settings import FOLLOWED_CLUBS
from touchline.sources.dataset import Dataset

_ROSTER_COLUMNS = (
    "player_code",
    "first_name",
    "second_name",
    "short_name",
    "total_points",
)


def player_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's position."""
    return players.get_player_positions(Dataset(spark, data_dir).players)


def club_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's short name."""
    return fixtures.club_names(Dataset(spark, data_dir).teams)


def rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players of every known club."""
    dataset = Dataset(spark, data_dir)
    return players.with_club(dataset.players, dataset.teams).select(*_ROSTER_COLUMNS)


def followed_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players from the followed clubs who meet the minimum points threshold."""
    dataset = Dataset(spark, data_dir)
    return players.get_club_scorers(
        dataset.players, dataset.teams, FOLLOWED_CLUBS
    ).select(*_ROSTER_COLUMNS)


def recent_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match rows used to compute recent form."""
    return value.get_recent_appearances(Dataset(spark, data_dir).histories)


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's recent mean points, total points and minutes."""
    form = value.compute_recent_form(Dataset(spark, data_dir).histories)
    return form.withColumn("avg_points", col("avg_points").cast("double"))


def all_minutes_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes played by club, surname and gameweek for all players."""
    dataset = Dataset(spark, data_dir)
    return minutes.minutes_by_week(dataset.players, dataset.histories, dataset.teams)


def fixture_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each fixture into one row for the home club and one for the away club."""
    return fixtures.explode_fixture_sides(Dataset(spark, data_dir).fixtures)


def distinct_difficulties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's distinct fixture difficulties for each gameweek it plays."""
    return fixtures.get_distinct_difficulties(Dataset(spark, data_dir).fixtures)


def weekly_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's fixture difficulty for each gameweek it plays."""
    weekly = fixtures.compute_weekly_difficulty(Dataset(spark, data_dir).fixtures)
    return weekly.withColumn("difficulty", col("difficulty").cast("double"))


def easiest_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five clubs with the easiest fixtures for each horizon, including ties."""
    return fixtures.select_easiest_clubs(fixture_outlook(spark, data_dir))


def outlook_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full fixture outlook with heatmap colours."""
    return fixtures.with_heat_colors(fixture_outlook(spark, data_dir))


def transfer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's net transfers and rank within their position."""
    dataset = Dataset(spark, data_dir)
    return market.compute_transfer_ranks(dataset.players, dataset.teams)


def market_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's position label, formatted net transfers and row colour."""
    dataset = Dataset(spark, data_dir)
    return market.net_transfers(dataset.players, dataset.teams).select(
        "player_code", "player_type", "formatted_net_transfers", "cell_color"
    )
