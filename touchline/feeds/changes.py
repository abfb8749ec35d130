"""Use landed responses to reconstruct the change history lost when stored rows are overwritten.

Responses are validated individually: a valid one is included even if a load rejected its pull.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    inline,
    lead,
    lit,
    max_by,
    struct,
    unix_seconds,
    when,
)

from touchline.feeds.lookups import build_current_id_map
from touchline.feeds.parsing import FETCH_ORDER, extract_valid_records
from touchline.feeds.payloads import FIXTURE_FEED, HISTORY_FEED, PLAYER_FEED
from touchline.feeds.rows import LEGACY_PLAYER_FEED
from touchline.functions.numbers import difference, zero_if_null
from touchline.operators.joins import attach
from touchline.operators.ranking import with_rank
from touchline.operators.sequences import collapse_runs, with_previous
from touchline.session import checkpointed
from touchline.squads.picks import get_final_picks, is_starter

TRACKED_FIELDS = (
    "team",
    "element_type",
    "now_cost",
    "total_points",
    "chance_of_playing_next_round",
)


def explode_changed_fields(labels: Mapping[str, str], label_col: str) -> Column:
    """Return a generator expression that emits one row per field that differs from `previous`.

    Rows contain `label_col`, `old_value` and `new_value`. `labels` maps each field to its
    `label_col` value. The comparison is null-safe.
    """
    pairs = array(
        *[
            struct(
                lit(label).alias(label_col),
                col("previous")[field].cast("bigint").alias("old_value"),
                col(field).cast("bigint").alias("new_value"),
            )
            for field, label in labels.items()
        ]
    )
    changes = F.filter(
        pairs, lambda pair: ~pair["old_value"].eqNullSafe(pair["new_value"])
    )
    return inline(when(col("previous").isNotNull(), changes))


def player_field_changes(
    snapshots: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Return one row per integer field change between a player's consecutive snapshots."""
    versions = extract_valid_records(snapshots, PLAYER_FEED, ["code", *fields])
    return (
        with_previous(
            versions, ["code"], FETCH_ORDER, struct(*fields), _fetch_epoch_seconds()
        )
        .select(
            "*", explode_changed_fields({field: field for field in fields}, "field")
        )
        .withColumnsRenamed({"code": "player_code", "fetched_at": "changed_at"})
        .select(
            "player_code",
            "response_id",
            "field",
            "changed_at",
            "old_value",
            "new_value",
        )
    )


def player_periods(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods for each player's club, position and price."""
    tracked_cols = ["team", "element_type", "now_cost"]
    versions = extract_valid_records(
        snapshots, PLAYER_FEED, ["code", *tracked_cols]
    ).withColumns({"valid_from": col("fetched_at"), "snapshots": lit(1)})
    aggs = {"valid_from": F.min, "snapshots": F.sum}
    valid_to = lead("valid_from").over(Window.partitionBy("code").orderBy("run"))
    periods = collapse_runs(
        versions, ["code"], FETCH_ORDER, tracked_cols, aggs, _fetch_epoch_seconds()
    )
    return periods.select(
        col("code").alias("player_code"),
        col("run").alias("version_no"),
        col("team").alias("team_id"),
        "element_type",
        "now_cost",
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "snapshots",
    )


def fixture_reschedules(responses: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return each fixture's gameweek changes since its stored row was last updated."""
    stored_fixtures = fixtures.select(
        "code", struct("event").alias("stored"), "updated_at"
    )
    updates = (
        extract_valid_records(
            responses, FIXTURE_FEED, ["code", "event", "team_h", "team_a"]
        )
        .transform(attach, stored_fixtures, ["code"])
        .where(col("updated_at").isNull() | (col("fetched_at") > col("updated_at")))
    )
    previous = coalesce("previous", "stored")
    return (
        with_previous(
            updates, ["code"], FETCH_ORDER, struct("event"), _fetch_epoch_seconds()
        )
        .where(previous.isNotNull() & ~previous["event"].eqNullSafe(col("event")))
        .select(
            "code",
            "response_id",
            col("fetched_at").alias("seen_at"),
            previous["event"].alias("old_event"),
            col("event").alias("new_event"),
            col("team_h").alias("h_team"),
            col("team_a").alias("a_team"),
        )
    )


def late_score_corrections(
    responses: DataFrame,
    histories: DataFrame,
    players: DataFrame,
    fixtures: DataFrame,
    picks: DataFrame,
) -> DataFrame:
    """Find stored points the feed later corrected, and count the squads that started the player."""
    records = extract_valid_records(
        responses, HISTORY_FEED, ["element", "fixture", "total_points"]
    )
    latest_points = records.groupBy("element", "fixture").agg(
        max_by("total_points", struct(*FETCH_ORDER)).alias("new_points"),
        F.max("fetched_at").alias("seen_at"),
    )
    player_ids = build_current_id_map(players).selectExpr(
        "id AS element", "code AS player_code"
    )
    fixture_ids = build_current_id_map(fixtures).selectExpr(
        "id AS fixture", "code AS fixture_code"
    )
    corrections = (
        latest_points.transform(attach, fixture_ids, ["fixture"], "inner")
        .transform(attach, player_ids, ["element"], "inner")
        .join(histories, ["player_code", "fixture_code"])
        .where(col("seen_at") > col("updated_at"))
        .where(col("points") != col("new_points"))
    )
    squad_counts = (
        get_final_picks(picks)
        .where(is_starter())
        .groupBy("player_code", "event")
        .agg(count_distinct("squad_id").alias("squads"))
    )
    return corrections.join(squad_counts, ["player_code", "event"], "left").select(
        "player_code",
        "fixture_code",
        "event",
        col("points").alias("old_points"),
        "new_points",
        "seen_at",
        zero_if_null("squads").alias("squads_affected"),
    )


def legacy_transfer_mapping(snapshots: DataFrame) -> DataFrame:
    """Compare players' latest net transfers and position ranks under current and legacy mappings.

    The legacy mapping swaps two transfer fields, so this shows the impact of migrating from it.
    """
    fields = ["element_type", "transfers_in", "transfers_out", "transfers_in_event"]
    legacy_map = LEGACY_PLAYER_FEED.sources
    latest_transfers = (
        extract_valid_records(snapshots, PLAYER_FEED, ["code", *fields])
        .groupBy(col("code").alias("player_code"))
        .agg(max_by(struct(*fields), struct(*FETCH_ORDER)).alias("latest"))
        .select("player_code", "latest.*")
        .select(
            "player_code",
            "element_type",
            col(legacy_map["transfers_out"]).alias("legacy_transfers_out"),
            col(legacy_map["transfers_in_event"]).alias("legacy_transfers_in_event"),
            difference("transfers_in", "transfers_out").alias("net_transfers"),
            difference("transfers_in", legacy_map["transfers_out"]).alias(
                "legacy_net_transfers"
            ),
        )
    )
    return (
        checkpointed(latest_transfers)
        .transform(with_rank, ["element_type"], "net_transfers", "group_rank")
        .transform(with_rank, ["element_type"], "legacy_net_transfers", "legacy_rank")
    )


def _fetch_epoch_seconds() -> Column:
    return unix_seconds("fetched_at")
