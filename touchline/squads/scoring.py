"""Squad scoring: constraint checks, points, transfer penalties and rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    map_from_entries,
    size,
    struct,
    try_element_at,
    when,
)

from touchline.functions.numbers import zero_if_null, total
from touchline.operators.joins import attach
from touchline.operators.ranking import with_rank
from touchline.rules import (
    BUDGET,
    MAX_PLAYERS_PER_CLUB,
    FREE_TRANSFERS,
    LAST_PLAYED_WEEK,
    TRANSFER_PENALTY,
)
from touchline.session import checkpointed
from touchline.squads.picks import get_final_picks, is_starter


def check_squad_constraints(
    picks: DataFrame,
    players: DataFrame,
    budget: int = BUDGET,
    club_cap: int = MAX_PLAYERS_PER_CLUB,
) -> DataFrame:
    """Check the budget and club cap per squad and gameweek, using current costs and clubs."""
    player_lookup = players.select("code", "team_id", "now_cost")
    total_cost = total("cost")
    largest_club_count = zero_if_null(
        F.max(when(col("team_id").isNotNull(), col("players")))
    )
    return (
        get_final_picks(picks)
        .join(player_lookup, col("player_code") == col("code"), "left")
        .repartition("squad_id", "event")
        .groupBy("squad_id", "event", "team_id")
        .agg(
            count("*").alias("players"),
            count_if(col("code").isNull()).alias("unknown"),
            F.sum("now_cost").alias("cost"),
        )
        .groupBy("squad_id", "event")
        .agg(
            F.sum("players").alias("players"),
            F.sum("unknown").alias("unknown_players"),
            total_cost.alias("total_cost"),
            (total_cost <= budget).alias("within_budget"),
            largest_club_count.alias("largest_club_count"),
            (largest_club_count <= club_cap).alias("within_club_cap"),
        )
    )


def score_picks(picks: DataFrame, histories: DataFrame) -> DataFrame:
    """Return the final picks with each player's gameweek `points` and a `played` flag."""
    min_gameweek = picks.agg(F.min("event")).scalar()
    weekly_stats = (
        histories.where(col("event") >= min_gameweek)
        .groupBy("player_code", "event")
        .agg(F.sum("points").alias("points"), F.max("minutes_played").alias("minutes"))
    )
    return (
        attach(get_final_picks(picks), weekly_stats, ["player_code", "event"])
        .withColumns(
            {"points": zero_if_null("points"), "played": zero_if_null("minutes") > 0}
        )
        .drop("minutes")
    )


def compute_gameweek_points(picks: DataFrame, histories: DataFrame) -> DataFrame:
    """Sum starter and bench points per squad and gameweek, without applying substitutions."""
    is_starting = is_starter()
    return (
        score_picks(picks, histories)
        .groupBy("squad_id", "event")
        .agg(
            count_if(is_starting).alias("starters"),
            total(when(is_starting, col("points"))).alias("points"),
            total(when(~is_starting, col("points"))).alias("bench_points"),
            count_if(is_starting & ~col("played")).alias("idle_starters"),
        )
    )


def compute_transfer_penalties(picks: DataFrame) -> DataFrame:
    """Compute each squad's transfers since its previous gameweek and the points penalty."""
    grouped_picks = get_final_picks(picks).groupBy("squad_id", "event")
    return _with_transfers(grouped_picks.agg(collect_set("player_code").alias("held")))


def build_leaderboard(
    picks: DataFrame, histories: DataFrame, last_played_week: int = LAST_PLAYED_WEEK
) -> DataFrame:
    """Compute each squad's points net of penalties, running total and overall rank per gameweek.

    A squad is included from its first gameweek onwards and scores 0 in gameweeks without picks.
    """
    weekly_net_points = checkpointed(
        score_picks(picks.where(col("event") <= last_played_week), histories)
        .groupBy("squad_id", "event")
        .agg(
            total(when(is_starter(), col("points"))).alias("points"),
            collect_set("player_code").alias("held"),
        )
        .transform(_with_transfers)
        .select("squad_id", "event", (col("points") - col("penalty")).alias("net"))
    )
    gameweeks = weekly_net_points.agg(collect_set("event")).scalar()
    cumulative_window = Window.partitionBy("squad_id").orderBy("event")
    standings = (
        weekly_net_points.groupBy("squad_id")
        .agg(
            F.min("event").alias("joined"),
            map_from_entries(collect_list(struct("event", "net"))).alias("net"),
        )
        .withColumn("gameweeks", gameweeks)
        .withColumn("event", explode("gameweeks"))
        .where(col("event") >= col("joined"))
        .select(
            "event",
            "squad_id",
            zero_if_null(try_element_at("net", "event")).alias("week_points"),
        )
        .withColumn("total_points", F.sum("week_points").over(cumulative_window))
    )
    return with_rank(standings, ["event"], "total_points", "overall_rank")


def _with_transfers(weeks: DataFrame) -> DataFrame:
    """Replace the `held` player array with transfer counts and a penalty per squad and gameweek."""
    squad_window = Window.partitionBy("squad_id").orderBy("event")
    current = col("held")
    previous = coalesce(lag("held").over(squad_window), "held")
    players_in = size(array_except(current, previous)).cast("bigint")
    return weeks.withColumns(
        {
            "previous_event": lag("event").over(squad_window),
            "players_in": players_in,
            "players_out": size(array_except(previous, current)).cast("bigint"),
            "penalty": greatest(players_in - FREE_TRANSFERS, lit(0)) * TRANSFER_PENALTY,
        }
    ).drop("held")
