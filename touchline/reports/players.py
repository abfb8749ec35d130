"""Views of the player table shared by several reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.rules import MIN_SEASON_POINTS


def get_player_positions(players: DataFrame) -> DataFrame:
    """Return a lookup of `player_code` to position (`element_type`)."""
    return players.select(col("code").alias("player_code"), "element_type")


def with_club(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Inner join players to their club's `short_name`, renaming `code` to `player_code`."""
    clubs = teams.select(col("id").alias("team_id"), "short_name")
    return players.withColumnRenamed("code", "player_code").join(clubs, "team_id")


def get_club_scorers(
    players: DataFrame,
    teams: DataFrame,
    clubs: Sequence[str],
    min_points: int = MIN_SEASON_POINTS,
) -> DataFrame:
    """Return players with at least `min_points` whose club's short name is in `clubs`."""
    return with_club(players, teams).where(
        col("short_name").isin(*clubs) & (col("total_points") >= min_points)
    )
