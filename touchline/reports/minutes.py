"""Reports on weekly minutes played and playing-time consistency."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    max_by,
    sqrt,
    try_divide,
    when,
)

from touchline.functions.nulls import all_not_null
from touchline.operators.sequences import collapse_runs
from touchline.reports.players import with_club
from touchline.rules import FULL_GAME_MINUTES, RECENT_START_WEEK


class Watchlist(NamedTuple):
    """A filter that selects one club's players by exact surname and minimum season points."""

    club: str
    surnames: Sequence[str]
    min_points: int

    def matches(self) -> Column:
        return (
            (col("short_name") == self.club)
            & col("second_name").isin(*self.surnames)
            & (col("total_points") >= self.min_points)
        )


def minutes_by_week(
    players: DataFrame,
    histories: DataFrame,
    teams: DataFrame,
    watchlists: Sequence[Watchlist] | None = None,
) -> DataFrame:
    """Sum minutes per club, surname and gameweek, optionally filtered by `watchlists`.

    Team-mates who share a surname are grouped together. Matches in the same week are summed, and
    weeks with no minutes played are kept.
    """
    selected_players = with_club(players, teams)
    if watchlists is not None:
        selected_players = selected_players.where(
            reduce(or_, map(Watchlist.matches, watchlists), lit(False))
        )
    return (
        histories.join(
            selected_players.select("player_code", "short_name", "second_name"),
            "player_code",
        )
        .groupBy("short_name", "event", "second_name")
        .agg(F.sum("minutes_played").alias("minutes_played"))
        .orderBy(*map(asc_nulls_last, ("short_name", "second_name", "event")))
    )


def compute_minutes_consistency(
    histories: DataFrame, since: int = RECENT_START_WEEK
) -> DataFrame:
    """Compute each player's mean and standard deviation of minutes, full-game streaks and trend.

    The trend is the mean minutes from gameweek `since` onwards minus the mean before it.
    """
    minutes = col("minutes_played").cast("bigint")
    is_recent = col("event") >= since
    sum_cols = {
        "matches": lit(1),
        "minutes": minutes,
        "squares": minutes * minutes,
        "recent_matches": is_recent.cast("int"),
        "recent_minutes": when(is_recent, minutes).otherwise(0),
    }
    matches = histories.where(all_not_null("event", "minutes_played")).withColumns(
        {"full": minutes >= FULL_GAME_MINUTES, **sum_cols}
    )
    runs = collapse_runs(
        matches,
        key=["player_code"],
        order=["event", "fixture_code"],
        same=["full"],
        measures=dict.fromkeys(sum_cols, F.sum),
        block=col("event"),
        row_count=histories.count(),
    )

    count, total_minutes, sum_squares, recent_count, recent_minutes = map(
        F.sum, sum_cols
    )
    full_games = when(col("full"), col("matches")).otherwise(0)
    earlier_mean = try_divide(total_minutes - recent_minutes, count - recent_count)
    scaled_variance = count * sum_squares.cast(
        "decimal(19,0)"
    ) - total_minutes * total_minutes.cast("decimal(19,0)")
    return runs.groupBy("player_code").agg(
        count.alias("matches"),
        F.sum(full_games).alias("full_games"),
        try_divide(total_minutes, count).alias("mean_minutes"),
        (sqrt(scaled_variance) / count).alias("minutes_stddev"),
        F.max(full_games).alias("longest_run"),
        max_by(full_games, "run").alias("current_run"),
        (try_divide(recent_minutes, recent_count) - earlier_mean).alias(
            "minutes_trend"
        ),
    )
