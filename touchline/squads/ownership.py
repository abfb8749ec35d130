"""Player ownership, co-ownership and upcoming fixture difficulty for squads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide

from touchline.functions.nulls import all_not_null
from touchline.functions.numbers import zero_if_null, total
from touchline.operators.baskets import find_frequent_pairs
from touchline.operators.joins import attach
from touchline.operators.ranking import with_rank
from touchline.reports.fixtures import explode_fixture_sides
from touchline.reports.players import get_player_positions
from touchline.rules import PLANNING_HORIZON, PLANNING_WEEK
from touchline.session import checkpointed
from touchline.squads.picks import get_current_holdings, get_final_picks


def compute_player_ownership(picks: DataFrame, players: DataFrame) -> DataFrame:
    """Compute each picked player's owner count, share, change and position rank per gameweek."""
    # Rows with a null player_code are subtotals that count all squads in the gameweek.
    owner_counts = checkpointed(
        get_final_picks(picks)
        .groupingSets([["event", "player_code"], ["event"]], "event", "player_code")
        .agg(count_distinct("squad_id").alias("owners"))
    )
    squad_counts = owner_counts.where(col("player_code").isNull()).selectExpr(
        "event", "owners AS squads"
    )
    prev_week_window = (
        Window.partitionBy("player_code").orderBy("event").rangeBetween(-1, -1)
    )
    return (
        owner_counts.where(all_not_null("player_code"))
        .withColumn(
            "owner_change",
            col("owners") - zero_if_null(F.max("owners").over(prev_week_window)),
        )
        .join(get_player_positions(players), "player_code", "left")
        .transform(with_rank, ["event", "element_type"], "owners", "position_rank")
        .transform(attach, squad_counts, ["event"])
        .select(
            "event",
            "player_code",
            "element_type",
            "owners",
            (col("owners") / col("squads")).alias("ownership"),
            "owner_change",
            "position_rank",
        )
    )


def find_co_owned_pairs(picks: DataFrame, min_squads: int = 3) -> DataFrame:
    """Return the player pairs that appear together in at least `min_squads` current squads.

    A `lift` above 1 means the pair co-occurs more often than expected if picked independently.
    """
    holdings = checkpointed(get_current_holdings(picks))
    total_squads = holdings.agg(count_distinct("squad_id").cast("double")).scalar()
    owner_count_product = col("baskets_a").cast("double") * col("baskets_b")
    return find_frequent_pairs(holdings, "squad_id", "player_code", min_squads).select(
        col("item_a").alias("player_a"),
        col("item_b").alias("player_b"),
        col("together").alias("squads"),
        col("baskets_a").alias("owners_a"),
        col("baskets_b").alias("owners_b"),
        (col("together") * total_squads / owner_count_product).alias("lift"),
    )


def compute_squad_fixture_outlook(
    picks: DataFrame,
    players: DataFrame,
    fixtures: DataFrame,
    week: int = PLANNING_WEEK,
    horizon: int = PLANNING_HORIZON,
) -> DataFrame:
    """Compute each current squad's match count and difficulty for `horizon` weeks from `week`."""
    team_outlook = (
        explode_fixture_sides(
            fixtures.where(col("event").between(week, week + horizon - 1))
        )
        .where(all_not_null("team"))
        .groupBy(col("team").alias("team_id"))
        .agg(
            count("*").alias("matches"),
            F.sum("difficulty").alias("difficulty"),
            count("difficulty").alias("graded"),
            F.min("week").alias("next_week"),
        )
    )
    player_outlook = attach(
        players.selectExpr("code AS player_code", "team_id"),
        team_outlook,
        ["team_id"],
        "inner",
    )
    return (
        get_current_holdings(picks)
        .join(player_outlook, "player_code", "left")
        .groupBy("squad_id")
        .agg(
            count("*").alias("players"),
            total("matches").alias("player_matches"),
            try_divide(F.sum("difficulty"), F.sum("graded")).alias("mean_difficulty"),
            count_if(~col("next_week").eqNullSafe(week)).alias("idle_next_week"),
        )
    )
