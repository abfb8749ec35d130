"""Forecasts of a player's points and playing time in a match, based on earlier gameweeks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from touchline.functions.nulls import all_not_null
from touchline.functions.numbers import zero_if_null
from touchline.models.linear import LinearModel
from touchline.reports.fixtures import below_middle
from touchline.reports.form import with_fixture
from touchline.reports.players import get_player_positions
from touchline.rules import FULL_GAME_MINUTES, RECENT_START_WEEK, SQUAD_QUOTAS

# Lookback window sizes, in gameweeks with a history row for the player. None is season to date.
FORM_WINDOWS = {"last": 1, "short": 3, "long": 8, "season": None}


def build_match_examples(
    histories: DataFrame, fixtures: DataFrame, players: DataFrame
) -> DataFrame:
    """Enrich history rows with fixture difficulty and form features from earlier gameweeks.

    For each of `FORM_WINDOWS`, the features are mean points, full-game rate and appearance rate.
    The means are smoothed with one extra all-zero match to down-weight short histories, and
    `novelty` decays from 1 as the history grows.
    """
    minutes = col("minutes_played")
    metrics = {
        "points": col("points"),
        "full": (minutes >= FULL_GAME_MINUTES).cast("int"),
        "used": (minutes > 0).cast("int"),
    }
    matches = histories.where(all_not_null("event")).select(
        "player_code", "fixture_code", "event", "was_home", "points", "minutes_played"
    )
    weekly = matches.groupBy("player_code", "event").agg(
        count("*").alias("matches"),
        *[F.sum(value).alias(n) for n, value in metrics.items()],
    )
    player_window = Window.partitionBy("player_code").orderBy("event")
    preceding_window = player_window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = weekly.withColumns(
        {
            name: zero_if_null(F.sum(name).over(preceding_window))
            for name in ("matches", *metrics)
        }
    )

    def rolling_sum(metric: str, weeks: int | None) -> Column:
        return col(metric) - (lag(metric, weeks, 0).over(player_window) if weeks else 0)

    form_columns = [(1 / (rolling_sum("matches", None) + 1)).alias("novelty")] + [
        (rolling_sum(metric, weeks) / (rolling_sum("matches", weeks) + 1)).alias(
            f"{metric}_{name}"
        )
        for metric in metrics
        for name, weeks in FORM_WINDOWS.items()
    ]
    # Never broadcast the features: they have about as many rows as `matches` and are much wider.
    form_features = running_totals.select("player_code", "event", *form_columns).hint(
        "merge"
    )
    return (
        with_fixture(matches, fixtures, "left")
        .join(form_features, ["player_code", "event"])
        .join(get_player_positions(players), "player_code", "left")
        .drop("team_id", "opponent_id", "week")
    )


def expected_points(
    histories: DataFrame,
    fixtures: DataFrame,
    players: DataFrame,
    model_folder: str,
    holdout_from: int = RECENT_START_WEEK,
) -> DataFrame:
    """Return predicted and actual points for each player in each holdout match."""
    mean_points = col("points_season")
    full_rate = col("full_short")
    features = [
        *_match_features(),
        mean_points * full_rate,
        mean_points * below_middle("difficulty"),
    ]
    model = LinearModel("gaussian", col("points"), features)
    examples = build_match_examples(histories, fixtures, players).where(
        all_not_null("points")
    )
    return model.hold_out(
        examples, model_folder, holdout_from, "predicted_points"
    ).selectExpr(
        "player_code",
        "fixture_code",
        "event",
        "points AS actual_points",
        "predicted_points",
    )


def playing_time(
    histories: DataFrame,
    fixtures: DataFrame,
    players: DataFrame,
    model_folder: str,
    holdout_from: int = RECENT_START_WEEK,
) -> DataFrame:
    """Return each player's probability of playing 60+ minutes, and the outcome, per holdout match."""
    model = LinearModel("binomial", col("played"), _match_features())
    examples = (
        build_match_examples(histories, fixtures, players)
        .where(all_not_null("minutes_played"))
        .withColumn("played", col("minutes_played") >= FULL_GAME_MINUTES)
    )
    return model.hold_out(examples, model_folder, holdout_from, "probability").select(
        "player_code", "fixture_code", "event", "played", "probability"
    )


def _match_features() -> list[Column]:
    return [
        *[
            col(f"{metric}_{name}")
            for metric in ("points", "full", "used")
            for name in FORM_WINDOWS
        ],
        *[col("element_type") == position for position in SQUAD_QUOTAS],
        col("novelty"),
        col("was_home"),
        below_middle("difficulty"),
    ]
