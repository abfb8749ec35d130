"""Club and player ratings adjusted for opponent strength."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from touchline.functions.nulls import all_not_null
from touchline.functions.numbers import difference
from touchline.operators.ridge import fit_paired_effects
from touchline.reports.results import get_played_fixtures
from touchline.rules import FULL_GAME_MINUTES, LAST_PLAYED_WEEK

# Ridge penalty: shrinks each effect towards zero, equivalent to adding this many average matches.
PRIOR_MATCHES = 10

AVERAGE_RATING, RATING_PER_GOAL = 1000, 100


def compute_club_ratings(
    fixtures: DataFrame,
    last_played: int = LAST_PLAYED_WEEK,
    prior_matches: float = PRIOR_MATCHES,
) -> DataFrame:
    """Compute club ratings, where 100 points equal a one-goal margin at a neutral venue."""
    margins = (
        get_played_fixtures(fixtures, last_played)
        .where(col("h_team") != col("a_team"))
        .select(
            col("h_team").alias("left"),
            col("a_team").alias("right"),
            difference("h_score", "a_score").alias("value"),
        )
    )
    return fit_paired_effects(margins, sign=-1, penalty=prior_matches).select(
        col("entity").alias("team"),
        col("rows").alias("matches"),
        (AVERAGE_RATING + RATING_PER_GOAL * col("effect")).alias("rating"),
    )


def compute_opponent_adjusted_points(
    histories: DataFrame, prior_matches: float = PRIOR_MATCHES
) -> DataFrame:
    """Compute each player's mean points in full games, raw and adjusted to an average opponent."""
    # Players and opponents share the entity column. Only player identifiers are numeric.
    full_games = histories.where(
        (col("minutes_played") >= FULL_GAME_MINUTES)
        & all_not_null("points", "opponent_team")
    ).select(
        col("player_code").cast("string").alias("left"),
        concat(lit("v "), "opponent_team").alias("right"),
        col("points").alias("value"),
    )
    return (
        fit_paired_effects(full_games, sign=1, penalty=prior_matches)
        .select(
            col("entity").try_cast("bigint").alias("player_code"),
            col("rows").alias("matches"),
            (col("total") / col("rows")).alias("raw_mean"),
            (col("mean") + col("effect")).alias("adjusted_points"),
        )
        .where(all_not_null("player_code"))
    )
