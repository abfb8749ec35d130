"""Reports on player points by gameweek, club and opponent."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from touchline.functions.nulls import all_not_null
from touchline.functions.numbers import map_lookup, zero_if_null, rounded_ratio, total
from touchline.operators.ranking import top_n_per_group, medians, with_rank
from touchline.operators.sequences import collapse_runs
from touchline.reports.players import get_player_positions
from touchline.rules import LINEUP_MAXIMUM, LINEUP_MINIMUM, LINEUP_SIZE


def with_fixture(
    histories: DataFrame, fixtures: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join fixtures to add `team_id`, `opponent_id`, `difficulty` and `week` for the player's side.

    The first three are null when `was_home` is null.
    """

    def select_by_venue(home_col: str, away_col: str) -> Column:
        return when(col("was_home"), col(home_col)).when(
            ~col("was_home"), col(away_col)
        )

    side_cols = ("h_team", "a_team", "h_team_diff", "a_team_diff")
    matches = fixtures.selectExpr("code AS fixture_code", "event AS week", *side_cols)
    derived_cols = {
        "team_id": select_by_venue("h_team", "a_team"),
        "opponent_id": select_by_venue("a_team", "h_team"),
        "difficulty": select_by_venue("h_team_diff", "a_team_diff"),
    }
    return (
        histories.join(matches, "fixture_code", how)
        .withColumns(derived_cols)
        .drop(*side_cols)
    )


def compute_rolling_form(histories: DataFrame, weeks: int = 5) -> DataFrame:
    """Compute form per player and gameweek over a rolling range of `weeks` gameweek numbers."""
    has_played = col("minutes_played") > 0
    weekly_totals = (
        histories.where(all_not_null("event"))
        .groupBy("player_code", "event")
        .agg(
            count_if(has_played).alias("played"),
            F.sum(when(has_played, col("points"))).alias("earned"),
            count(when(has_played, col("points"))).alias("scored"),
            total("points").alias("points"),
        )
    )
    player_window = Window.partitionBy("player_code").orderBy("event")
    form_window = player_window.rangeBetween(1 - weeks, Window.currentRow)
    form_points = F.sum("earned").over(form_window)
    return weekly_totals.select(
        "player_code",
        "event",
        F.sum("played").over(form_window).alias("matches"),
        form_points.alias(f"last_{weeks}_total_points"),
        rounded_ratio(form_points, F.sum("scored").over(form_window))
        .cast("double")
        .alias("avg_points"),
        F.sum("points").over(player_window).alias("season_points"),
    )


def select_team_of_the_week(histories: DataFrame, players: DataFrame) -> DataFrame:
    """Select the highest-scoring eleven in a valid formation for each gameweek, ignoring cost."""
    scores = (
        histories.where(all_not_null("event"))
        .groupBy("event", "player_code")
        .agg(total("points").alias("week_points"))
        .join(get_player_positions(players), "player_code")
        .where(col("element_type").isin(*LINEUP_MAXIMUM))
    )
    order_by = [desc("week_points"), "player_code"]
    position = col("element_type")
    position_rank = col("depth")
    flex_slots = LINEUP_SIZE - sum(LINEUP_MINIMUM.values())
    selection_rank = row_number().over(
        Window.partitionBy("event", "required").orderBy(*order_by)
    )
    return (
        top_n_per_group(
            scores,
            ["event", "element_type"],
            order_by,
            max(LINEUP_MAXIMUM.values()),
            "depth",
        )
        .where(position_rank <= map_lookup(position, LINEUP_MAXIMUM))
        .repartition("event")
        .withColumn("required", position_rank <= map_lookup(position, LINEUP_MINIMUM))
        .withColumn("queue", selection_rank)
        .where(col("required") | (col("queue") <= flex_slots))
        .select(
            "event",
            "player_code",
            "element_type",
            "week_points",
            F.sum("week_points").over(Window.partitionBy("event")).alias("team_points"),
        )
    )


def compute_club_spells(histories: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Compute each player's continuous spells at a club from the side they played on in each match.

    The history `team` column cannot be used because it holds the player's club at load time.
    """
    measures = {
        "first_event": F.min,
        "last_event": F.max,
        "matches": F.sum,
        "points": F.sum,
    }
    week = col("week")
    matches = (
        with_fixture(histories, fixtures)
        .where(all_not_null("team_id", "week"))
        .withColumns({"first_event": week, "last_event": week, "matches": lit(1)})
        .withColumn("points", zero_if_null("points"))
    )
    order_by = ["week", "fixture_code"]
    spells = collapse_runs(
        matches,
        ["player_code"],
        order_by,
        ["team_id"],
        measures,
        week,
        row_count=histories.count(),
    )
    return spells.select(
        "player_code", col("run").alias("spell_no"), "team_id", *measures
    )


def compute_points_by_difficulty(
    histories: DataFrame, fixtures: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute points and clean sheets per appearance by position, fixture difficulty and venue."""
    group_cols = ["element_type", "difficulty", "was_home"]
    appearances = _get_appearances(histories, fixtures, players).where(
        all_not_null("difficulty")
    )
    stats = appearances.groupBy(*group_cols).agg(
        count("*").alias("appearances"),
        count_distinct("player_code").alias("players"),
        avg("points").alias("mean_points"),
        (count_if(col("cs") > 0) / count("*")).alias("clean_sheet_rate"),
    )
    return stats.join(
        medians(appearances, group_cols, "points", "median_points"), group_cols
    ).select(
        *group_cols,
        "appearances",
        "players",
        "mean_points",
        "median_points",
        "clean_sheet_rate",
    )


def compute_points_conceded(
    histories: DataFrame, fixtures: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute the points each club concedes per match to each position; rank 1 concedes the most."""
    points_per_match = rounded_ratio(col("points"), col("matches"))
    conceded = (
        _get_appearances(histories, fixtures, players)
        .where(all_not_null("opponent_id"))
        .groupBy("opponent_id", "element_type")
        .agg(
            count_distinct("fixture_code").alias("matches"),
            F.sum("points").alias("points"),
        )
        .withColumn("points_per_match", points_per_match.cast("double"))
        .withColumn("hundredths", (points_per_match * 100).cast("bigint"))
    )
    return with_rank(conceded, ["element_type"], "hundredths", "softness_rank").drop(
        "hundredths"
    )


def _get_appearances(
    histories: DataFrame, fixtures: DataFrame, players: DataFrame
) -> DataFrame:
    appearances = histories.where(
        (col("minutes_played") > 0) & all_not_null("points", "was_home")
    )
    known_positions = get_player_positions(players).where(all_not_null("element_type"))
    return with_fixture(appearances, fixtures).join(known_positions, "player_code")
