"""Alerts on changes to a player's price, club or chance of playing."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from touchline.feeds.changes import explode_changed_fields
from touchline.feeds.parsing import extract_valid_records
from touchline.feeds.payloads import PLAYER_FEED
from touchline.operators.partitioning import ensure_min_partitions
from touchline.schemas import to_ddl
from touchline.session import checkpointed
from touchline.sources.versioned import VersionedTable
from touchline.streaming.runner import StreamRunner

# Maps each monitored field to its alert type.
ALERT_TYPES = {
    "now_cost": "price",
    "team": "club",
    "chance_of_playing_next_round": "availability",
}

_ALERT_SCHEMA = "player_code bigint, fetched_at timestamp, alert string, old_value bigint, new_value bigint"
_STATE_COLUMNS = {
    "code": "bigint",
    "fetched_at": "timestamp",
    **{name: PLAYER_FEED.fields[name] for name in ALERT_TYPES},
}


class PlayerAlerts:
    """Maintains an append-only alert log and each player's latest state in `folder`.

    Snapshots are processed in arrival order. A snapshot fetched no later than one already accepted
    for the same player is dropped, so alerts never need to be retracted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._log = VersionedTable(spark, f"{folder}/alerts", _ALERT_SCHEMA)
        self._latest = VersionedTable(
            spark, f"{folder}/latest", to_ddl(_STATE_COLUMNS), ["code"]
        )

    def start(self, runner: StreamRunner) -> StreamingQuery:
        return runner.start(runner.read(PLAYER_FEED.responses), self.apply)

    def read(self) -> DataFrame:
        return self._log.read()

    def apply(self, snapshots: DataFrame, batch_label: str) -> None:
        """Process a micro-batch. Alerts are written first and only once, so retries are idempotent."""
        records = extract_valid_records(
            ensure_min_partitions(snapshots), PLAYER_FEED, ["code", *ALERT_TYPES]
        )
        accepted = checkpointed(_filter_in_order_records(records, self._latest.read()))
        if self._log.find(batch_label) is None:
            player_code = col("code").alias("player_code")
            alerts = accepted.select(
                player_code, "fetched_at", explode_changed_fields(ALERT_TYPES, "alert")
            )
            self._log.add(alerts, batch_label)
        self._latest.add(
            accepted.where("is_newest").select(*_STATE_COLUMNS), batch_label
        )


def _filter_in_order_records(records: DataFrame, latest_state: DataFrame) -> DataFrame:
    """Drop duplicate and out-of-order records, and add the `previous` accepted state to the rest."""
    state = struct("fetched_at", *ALERT_TYPES)
    arrival_order = struct("landed_at", "response_id")
    # Deduplicate by player and fetch time, keeping the earliest arrival.
    deduplicated = (
        records.groupBy("code", "fetched_at")
        .agg(
            F.min(arrival_order).alias("arrival"),
            min_by(state, arrival_order).alias("state"),
        )
        .join(latest_state.select("code", state.alias("stored")), "code", "left")
        .where(_is_newer_than("stored"))
    )
    player_window = Window.partitionBy("code")
    preceding_window = player_window.orderBy("arrival").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return deduplicated.select(
        "code",
        "state.*",
        coalesce(F.max("state").over(preceding_window), "stored").alias("previous"),
        (col("fetched_at") == F.max("fetched_at").over(player_window)).alias(
            "is_newest"
        ),
    ).where(_is_newer_than("previous"))


def _is_newer_than(state_col: str) -> Column:
    return col(state_col).isNull() | (col("fetched_at") > col(state_col)["fetched_at"])
