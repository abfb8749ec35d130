"""Resolve the season-scoped ids in history records to stable codes and club names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, struct, when

from touchline.operators.joins import attach, may_broadcast, split_by_bloom_filter
from touchline.operators.partitioning import repartition_by_row_count
from touchline.operators.upsert import measure_batch
from touchline.session import staged


def build_current_id_map(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Map each non-null `id` to the `code` and `extra_cols` of its latest row.

    Rows are never deleted and ids are reused, so several rows may share an id; `candidates` counts
    them. The most recently updated row is selected, with ties broken by the highest code.
    """
    latest_row = F.max(struct("updated_at", "code", *extra_cols))
    return (
        df.where(col("id").isNotNull())
        .groupBy("id")
        .agg(latest_row.alias("winner"), count("*").alias("candidates"))
        .select(
            "id",
            "winner.code",
            *[f"winner.{name}" for name in extra_cols],
            "candidates",
        )
    )


def build_id_lookups(players: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Union the player and fixture id maps, with `kind` as the discriminator column."""
    player_ids = build_current_id_map(players, "team_id").withColumn(
        "kind", lit("player")
    )
    fixture_ids = build_current_id_map(fixtures, "event").withColumn(
        "kind", lit("fixture")
    )
    return player_ids.unionByName(fixture_ids, allowMissingColumns=True).select(
        "kind", "id", "code", "team_id", "event", "candidates"
    )


def resolve_ids(
    records: DataFrame,
    players: DataFrame,
    fixtures: DataFrame,
    teams: DataFrame,
    join_fn: Callable[[DataFrame, DataFrame, list[str]], DataFrame] = attach,
) -> DataFrame:
    """Add `player_code`, `team`, `fixture_code`, `event` and `opponent_name` to history records.

    Unmatched records are kept; `lookup_misses` identifies the failed lookups. `team` is the short
    name of the player's current club, which may differ from their club at match time.
    `join_fn` joins each lookup table to the records.
    """

    def build_team_lookup(key: str, name_col: str, flag_col: str) -> DataFrame:
        return teams.selectExpr(
            f"id AS {key}", f"short_name AS {name_col}", f"true AS {flag_col}"
        )

    player_ids = attach(
        build_current_id_map(players, "team_id"),
        build_team_lookup("team_id", "team", "club_found"),
        ["team_id"],
    ).selectExpr("id AS element", "code AS player_code", "team", "club_found")
    fixture_ids = build_current_id_map(fixtures, "event").selectExpr(
        "id AS fixture", "code AS fixture_code", "event"
    )
    opponents = build_team_lookup("opponent_team", "opponent_name", "opponent_found")

    with_opponents = join_fn(records, opponents, ["opponent_team"])
    return join_fn(
        join_fn(with_opponents, fixture_ids, ["fixture"]), player_ids, ["element"]
    )


def resolve_distinct_ids(
    records: DataFrame,
    players: DataFrame,
    fixtures: DataFrame,
    teams: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = staged,
) -> DataFrame:
    """Run `resolve_ids` with joins tuned for wide records that are cheap to rescan.

    Lookups are pruned to the ids in use, written out by `materialize` and counted. Small lookups
    are broadcast; for large ones, the records are split into partitions of bounded size.
    Skewed join keys are left to adaptive query execution, which can split their partitions.
    """

    def join_lookup(
        df: DataFrame, lookup: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        lookup = materialize(lookup)
        if may_broadcast(df.sparkSession, lookup.count()):
            return df.join(broadcast(lookup), join_keys, "left")
        stats = measure_batch(records, join_keys)
        df = (
            df if stats.crowded else repartition_by_row_count(df, join_keys, stats.size)
        )
        return df.join(lookup.hint("merge"), join_keys, "left")

    players, _ = split_by_bloom_filter(
        players, records.selectExpr("element AS id"), "id"
    )
    fixtures, _ = split_by_bloom_filter(
        fixtures, records.selectExpr("fixture AS id"), "id"
    )
    return resolve_ids(records, players, fixtures, teams, join_lookup)


def lookup_misses() -> dict[str, Column]:
    """Map each `resolve_ids` lookup to an expression for its unmatched id, null on a match."""
    is_known_player = col("player_code").isNotNull()
    return {
        "player": when(~is_known_player, col("element")),
        "fixture": when(col("fixture_code").isNull(), col("fixture")),
        "club": when(is_known_player & col("club_found").isNull(), col("element")),
        "opponent": when(col("opponent_found").isNull(), col("opponent_team")),
    }
