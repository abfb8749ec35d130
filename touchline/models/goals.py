"""Goal forecasts per fixture, a more granular measure than the five difficulty levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, log, when

from touchline.functions.nulls import all_not_null
from touchline.functions.numbers import zero_if_null
from touchline.models.linear import LinearModel
from touchline.operators.joins import attach
from touchline.reports.fixtures import below_middle, explode_fixture_sides
from touchline.rules import LAST_PLAYED_WEEK, RECENT_START_WEEK
from touchline.session import checkpointed

# Prior for smoothing a club's goal rates: the number of pseudo-matches and goals per side in each.
PRIOR_MATCHES, TYPICAL_GOALS = 5, 1.4


def build_side_examples(
    fixtures: DataFrame, teams: DataFrame, holdout_from: int
) -> DataFrame:
    """Build one row per fixture side, with its `attack` rate and its opponent's `defence` rate.

    These are goals scored and conceded per match, respectively, in the fixtures marked `training`.
    A training fixture's own score is excluded (leave-one-out) to avoid target leakage.
    """
    is_training = (col("week") < holdout_from) & all_not_null("scored", "conceded")
    sides = explode_fixture_sides(fixtures.where(all_not_null("event"))).withColumn(
        "training", is_training
    )
    team_stats = (
        sides.where(is_training & all_not_null("team"))
        .groupBy("team")
        .agg(count("*").alias("matches"), F.sum("scored"), F.sum("conceded"))
        .toDF("id", "matches", "attack", "defence")
        .join(teams.select("id", "strength"), "id", "full")
    )
    excluded_goals = when(col("training"), col("scored")).otherwise(0)
    for role, metric in (("team", "attack"), ("opponent", "defence")):
        role_stats = team_stats.selectExpr(
            f"id AS {role}", "matches", metric, f"strength AS {role}_strength"
        )
        other_matches = zero_if_null("matches") - col("training").cast("int")
        other_goals = zero_if_null(col(metric) - excluded_goals)
        rate = (other_goals + PRIOR_MATCHES * TYPICAL_GOALS) / (
            other_matches + PRIOR_MATCHES
        )
        sides = (
            attach(sides, role_stats, [role]).withColumn(metric, rate).drop("matches")
        )
    return sides


def predict_match_goals(
    fixtures: DataFrame,
    teams: DataFrame,
    model_folder: str,
    holdout_from: int = RECENT_START_WEEK,
    last_played: int = LAST_PLAYED_WEEK,
) -> DataFrame:
    """Predict home and away goals for each holdout fixture, with the actual score if played."""
    features = [
        col("is_home"),
        log("attack"),
        log("defence"),
        *map(below_middle, ("difficulty", "opponent_difficulty")),
        *map(below_middle, ("team_strength", "opponent_strength")),
    ]
    model = LinearModel("poisson", greatest("scored", lit(0)), features, penalty=1e-2)
    sides = checkpointed(build_side_examples(fixtures, teams, holdout_from))
    model.fit(sides.where("training"), model_folder)

    is_home = col("is_home")
    actual_goals = when(col("week") <= last_played, col("scored"))
    return (
        model.score(sides.where(col("week") >= holdout_from), model_folder, "goals")
        .groupBy("code", col("week").alias("event"))
        .agg(
            F.max(when(is_home, actual_goals)).alias("h_score"),
            F.max(when(~is_home, actual_goals)).alias("a_score"),
            F.max(when(is_home, col("goals"))).alias("expected_home_goals"),
            F.max(when(~is_home, col("goals"))).alias("expected_away_goals"),
        )
    )
