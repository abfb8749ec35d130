"""Approximate statistics from mergeable sketches, whose size does not grow with the input."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
)

from touchline.functions.nulls import all_not_null
from touchline.reports.players import get_player_positions
from touchline.rules import LAST_PLAYED_WEEK
from touchline.squads.picks import is_starter
from touchline.squads.scoring import score_picks


def estimate_manager_reach(
    picks: DataFrame, players: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate the distinct managers in the full pick history per player, per club and overall.

    Builds one HyperLogLog sketch per player and merges them for the club and overall counts. The
    standard error is about 1 / sqrt(2 ** `precision`).
    """
    clubs = players.where(all_not_null("team_id")).selectExpr(
        "code AS player_code", "team_id"
    )
    entity_by_level = create_map(
        *(lit("player"), col("player_code")),
        *(lit("club"), col("team_id")),
        *(lit("all"), lit(0)),
    )
    return (
        picks.groupBy("player_code")
        .agg(hll_sketch_agg("squad_id", precision).alias("sketch"))
        .join(clubs, "player_code")
        .select(explode(entity_by_level).alias("level", "entity_id"), "sketch")
        .groupBy("level", "entity_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("managers"))
    )


def estimate_player_percentiles(
    histories: DataFrame, players: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 of points, price and owner count per position and gameweek.

    Each estimate is an observed value with a relative rank error of at most 1 / `accuracy`.
    """
    percentiles = (50, 90, 99)

    def summarize_measure(measure: str) -> Column:
        quantiles = percentile_approx(
            measure, [pct / 100 for pct in percentiles], accuracy
        )
        return struct(
            lit(measure).alias("measure"),
            count(measure).alias("observations"),
            *[
                quantiles[index].alias(f"p{pct}")
                for index, pct in enumerate(percentiles)
            ],
        )

    return (
        histories.where((col("minutes_played") > 0) & all_not_null("event"))
        .join(
            get_player_positions(players).where(all_not_null("element_type")),
            "player_code",
        )
        .groupBy("event", "element_type")
        .agg(
            array(*map(summarize_measure, ("points", "price", "selected"))).alias(
                "summaries"
            )
        )
        .select("event", "element_type", inline("summaries"))
        .where(col("observations") > 0)
    )


def estimate_most_picked(
    picks: DataFrame, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Estimate pick counts for players with at least `min_share` of a gameweek's saved picks.

    Counts are accurate to within `error` times the total picks. Every player at or above
    `min_share` is returned, and none more than twice `error` below it.
    """
    threshold = min_share - error
    # Spark rounds its frequent-items sketch up to M slots, giving a maximum error of 3.5 / M.
    top_players = call_function(
        "approx_top_k",
        col("player_code"),
        lit(math.ceil(1 / (threshold - error))),
        lit(math.ceil(3.5 / error)),
    )
    return (
        picks.where(all_not_null("player_code"))
        .groupBy("event")
        .agg(top_players.alias("leaders"), count("*").alias("total_picks"))
        .select("event", inline("leaders").alias("player_code", "picks"), "total_picks")
        .where(col("picks") >= threshold * col("total_picks"))
    )


def estimate_rank_cutoffs(
    picks: DataFrame,
    histories: DataFrame,
    top_percents: Sequence[int] = (1, 10, 50),
    last_played: int = LAST_PLAYED_WEEK,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate the gameweek score needed to rank in each top percentage of squads."""
    quantiles = [1 - pct / 100 for pct in top_percents]
    cutoffs = percentile_approx("score", quantiles, accuracy)
    return (
        score_picks(
            picks.where(is_starter() & (col("event") <= last_played)), histories
        )
        .groupBy("event", "squad_id")
        .agg(F.sum("points").alias("score"))
        .groupBy("event")
        .agg(count("*").alias("squads"), cutoffs.alias("cutoffs"))
        .withColumn("cutoffs", map_from_arrays(lit(list(top_percents)), "cutoffs"))
        .select("event", "squads", explode("cutoffs").alias("top_percent", "cutoff"))
        .select("event", "top_percent", "squads", "cutoff")
    )
