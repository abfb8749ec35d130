"""Player value reports: season and recent points relative to cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    desc_nulls_first,
    map_from_entries,
    regr_intercept,
    regr_slope,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from touchline.functions.nulls import all_not_null
from touchline.functions.numbers import zero_if_null, rounded_mean, rounded_ratio
from touchline.operators.joins import attach
from touchline.operators.ranking import top_n_per_group, medians
from touchline.reports.players import get_club_scorers
from touchline.rules import MAX_PLAYERS_PER_CLUB, MIN_SEASON_POINTS, RECENT_START_WEEK
from touchline.session import checkpointed

SEASON_VALUE_COLUMN = "points_per_game_per_million_pound_season"
RECENT_VALUE_COLUMN = "points_per_game_per_million_pound_last_five"


def get_recent_appearances(
    histories: DataFrame, since: int = RECENT_START_WEEK
) -> DataFrame:
    """Return match rows from gameweek `since` onwards in which the player played."""
    return histories.where((col("minutes_played") > 0) & (col("event") >= since))


def compute_recent_form(
    histories: DataFrame, since: int = RECENT_START_WEEK
) -> DataFrame:
    """Aggregate recent appearances by player: mean points (2 decimals), total points, minutes."""
    return (
        get_recent_appearances(histories, since)
        .groupBy("player_code")
        .agg(
            rounded_mean("points").alias("avg_points"),
            F.sum("points").alias("last_5_total_points"),
            F.sum("minutes_played").alias("recent_minutes"),
        )
    )


def value_for_money(
    players: DataFrame,
    histories: DataFrame,
    teams: DataFrame,
    clubs: Sequence[str],
    since: int = RECENT_START_WEEK,
    min_points: int = MIN_SEASON_POINTS,
) -> DataFrame:
    """Compute season and recent points per game per unit cost for players in `clubs`.

    Despite the column names, cost is in its stored unit: tenths of a million.
    """
    return (
        get_club_scorers(players, teams, clubs, min_points)
        .join(compute_recent_form(histories, since), "player_code")
        .select(
            "player_code",
            "first_name",
            "second_name",
            col("short_name").alias("team_short_name"),
            per_unit_cost("point_per_game").cast("double").alias(SEASON_VALUE_COLUMN),
            per_unit_cost("avg_points").cast("double").alias(RECENT_VALUE_COLUMN),
            "total_points",
        )
        .orderBy(
            "team_short_name", desc_nulls_first(SEASON_VALUE_COLUMN), "player_code"
        )
    )


def form_vs_season(
    players: DataFrame,
    histories: DataFrame,
    teams: DataFrame,
    clubs: Sequence[str],
    since: int = RECENT_START_WEEK,
    min_points: int = MIN_SEASON_POINTS,
) -> DataFrame:
    """Return recent points, season points and cost for players in `clubs`."""
    return (
        get_club_scorers(players, teams, clubs, min_points)
        .join(compute_recent_form(histories, since), "player_code")
        .select(
            "player_code",
            "first_name",
            "second_name",
            col("short_name").alias("team_short_name"),
            "total_points",
            "last_5_total_points",
            "now_cost",
        )
        .orderBy("team_short_name", "player_code")
    )


def assign_value_quadrants(
    players: DataFrame,
    histories: DataFrame,
    since: int = RECENT_START_WEEK,
    min_points: int = MIN_SEASON_POINTS,
) -> DataFrame:
    """Assign each player a quadrant using their position's median season and recent values.

    A `bargain` is above both medians, `rising` above only the recent median, `fading` above only
    the season median, and `poor` above neither.
    """
    player_values = checkpointed(
        _compute_player_values(players, histories, since, min_points).select(
            "player_code",
            "element_type",
            per_unit_cost("point_per_game").alias("season"),
            per_unit_cost("avg_points").alias("recent"),
        )
    )
    position_medians = (
        player_values.unpivot("element_type", ["season", "recent"], "span", "value")
        .transform(medians, ["element_type", "span"], "value", "median")
        .groupBy("element_type")
        .agg(map_from_entries(collect_list(struct("span", "median"))).alias("median"))
    )
    above_season_median = col("season") > col("median")["season"]
    above_recent_median = col("recent") > col("median")["recent"]
    return attach(player_values, position_medians, ["element_type"]).select(
        "player_code",
        "element_type",
        col("season").cast("double").alias("season_value"),
        col("recent").cast("double").alias("recent_value"),
        when(above_season_median & above_recent_median, "bargain")
        .when(above_recent_median, "rising")
        .when(above_season_median, "fading")
        .otherwise("poor")
        .alias("quadrant"),
    )


def compute_value_correlation(
    players: DataFrame,
    histories: DataFrame,
    since: int = RECENT_START_WEEK,
    min_points: int = MIN_SEASON_POINTS,
) -> DataFrame:
    """Compute the correlation and linear regression of recent on season value by position."""

    def compute_value(points_column: str) -> Column:
        # Dividing whole numbers gives equal doubles for equal ratios, so `has_variance` is exact.
        return (col(points_column) * 10_000).cast("double") / (
            col("now_cost") * 10_000.0
        )

    def has_variance(column: Column) -> Column:
        return F.min(column) < F.max(column)

    season = compute_value("point_per_game")
    recent = compute_value("avg_points")
    stddev_product = stddev_pop(season) * stddev_pop(recent)
    correlation = try_divide(covar_pop(season, recent), stddev_product)
    return (
        _compute_player_values(players, histories, since, min_points)
        .groupBy("element_type")
        .agg(
            count("*").alias("players"),
            when(has_variance(season) & has_variance(recent), correlation).alias(
                "correlation"
            ),
            when(has_variance(season), regr_slope(recent, season)).alias("slope"),
            when(has_variance(season), regr_intercept(recent, season)).alias(
                "intercept"
            ),
        )
    )


def select_shortlist_picks(
    shortlists: DataFrame,
    players: DataFrame,
    histories: DataFrame,
    since: int = RECENT_START_WEEK,
    min_points: int = MIN_SEASON_POINTS,
    min_minutes: int = 180,
    max_per_club: int = MAX_PLAYERS_PER_CLUB,
) -> DataFrame:
    """Select the top eligible players by recent points for each `next_3` or `next_5` club."""
    shortlisted_clubs = (
        shortlists.where(col("shortlist").isin("next_3", "next_5"))
        .groupBy(col("team").alias("team_id"), "short_name")
        .agg((count("*") == 2).alias("on_both_lists"))
    )
    eligible_players = (
        players.where(col("total_points") >= min_points)
        .withColumnRenamed("code", "player_code")
        .join(shortlisted_clubs, "team_id")
        .join(compute_recent_form(histories, since), "player_code")
        .where(col("recent_minutes") >= min_minutes)
        .withColumn("recent_points", zero_if_null("last_5_total_points"))
    )
    order_by = [desc("recent_points"), asc_nulls_last("now_cost"), "player_code"]
    return top_n_per_group(
        eligible_players, ["team_id"], order_by, max_per_club, "pick"
    ).select(
        "team_id",
        "pick",
        "short_name",
        "on_both_lists",
        "player_code",
        "second_name",
        "now_cost",
        "recent_minutes",
        "recent_points",
    )


def per_unit_cost(points_column: str) -> Column:
    """Divide a points column by `now_cost`, rounded to two decimals; null if the cost is zero."""
    return rounded_ratio(col(points_column), col("now_cost"))


def _compute_player_values(
    players: DataFrame, histories: DataFrame, since: int, min_points: int
) -> DataFrame:
    return (
        players.where((col("total_points") >= min_points) & (col("now_cost") > 0))
        .where(all_not_null("element_type", "point_per_game"))
        .withColumnRenamed("code", "player_code")
        .join(compute_recent_form(histories, since), "player_code")
        .where(all_not_null("avg_points"))
    )
