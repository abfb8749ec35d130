"""Streaming ownership counts, updated as managers save and change their picks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, greatest, lit, struct
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.nulls import all_not_null
from touchline.functions.numbers import zero_if_null
from touchline.schemas import SQUAD_PICKS
from touchline.session import checkpointed
from touchline.sources.versioned import VersionedTable
from touchline.squads.picks import SLOT_KEY, is_starter, get_latest_picks
from touchline.streaming.runner import StreamRunner

# Slots are ordered by gameweek first so that each batch can skip data for past gameweeks.
_SLOT_ORDER = ("event", "squad_id", "slot")
_COUNT_KEY = ["event", "player_code"]
_COUNT_COLUMNS = ("owners", "starters")
_COUNT_SCHEMA = "event int, player_code bigint, owners bigint, starters bigint"


class LiveOwnership:
    """Maintains owner and starter counts per gameweek and player, and each slot's latest pick.

    Both tables are stored in `folder`. Each batch processes only the affected squads and applies
    the resulting deltas to the counts. Out-of-order and duplicate picks are supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._slots = VersionedTable(
            spark, f"{folder}/slots", SQUAD_PICKS.schema, _SLOT_ORDER
        )
        self._counts = VersionedTable(
            spark, f"{folder}/counts", _COUNT_SCHEMA, _COUNT_KEY
        )

    def start(self, runner: StreamRunner) -> StreamingQuery:
        return runner.start(runner.read(SQUAD_PICKS), self.apply)

    def read(self) -> DataFrame:
        return self._counts.read().where(col("owners") > 0)

    def apply(self, picks: DataFrame, batch_label: str) -> None:
        """Process a micro-batch. Counts are written first and only once, so retries are idempotent."""
        gameweek_filter = col("event").between(
            *picks.agg(F.min("event"), F.max("event")).first()
        )
        slots = checkpointed(
            _compute_slot_changes(self._slots.read().where(gameweek_filter), picks)
        )
        if self._counts.find(batch_label) is None:
            self._counts.add(
                _compute_updated_counts(
                    self._counts.read().where(gameweek_filter), slots
                ),
                batch_label,
            )
        changed_slots = slots.where(~col("after").eqNullSafe(col("before")))
        self._slots.add(
            changed_slots.select(*SLOT_KEY, "after.player_code", "after.saved_at"),
            batch_label,
        )


def _compute_slot_changes(stored_slots: DataFrame, picks: DataFrame) -> DataFrame:
    """Return each slot's `before` and `after` pick for the squad gameweeks in `picks`."""
    pick_struct = struct("saved_at", "player_code")
    squad_weeks = picks.select("squad_id", "event").distinct()
    affected_slots = stored_slots.join(squad_weeks, squad_weeks.columns, "left_semi")
    latest_picks = get_latest_picks(picks).select(*SLOT_KEY, pick_struct.alias("saved"))
    return (
        affected_slots.select(*SLOT_KEY, pick_struct.alias("before"))
        .join(latest_picks, list(SLOT_KEY), "full")
        .select(*SLOT_KEY, "before", greatest("before", "saved").alias("after"))
    )


def _compute_updated_counts(counts: DataFrame, slots: DataFrame) -> DataFrame:
    """Return updated counts for players whose ownership or starter status changes in `slots`."""

    def compute_delta(condition: Column) -> Column:
        matches_after = col("is_new") & condition
        matches_before = ~col("is_new") & condition
        return F.max(matches_after).cast("int") - F.max(matches_before).cast("int")

    before_after_map = create_map(
        lit(False), "before.player_code", lit(True), "after.player_code"
    )
    deltas = (
        slots.select(
            *SLOT_KEY, explode(before_after_map).alias("is_new", "player_code")
        )
        .where(all_not_null("player_code"))
        .groupBy("squad_id", *_COUNT_KEY)
        .agg(
            compute_delta(lit(True)).alias("owners"),
            compute_delta(is_starter()).alias("starters"),
        )
        .where((col("owners") != 0) | (col("starters") != 0))
        .groupBy(*_COUNT_KEY)
        .agg(*[F.sum(name).alias(f"more_{name}") for name in _COUNT_COLUMNS])
    )
    return deltas.join(counts, _COUNT_KEY, "left").select(
        *_COUNT_KEY,
        *[
            (zero_if_null(name) + col(f"more_{name}")).alias(name)
            for name in _COUNT_COLUMNS
        ],
    )
