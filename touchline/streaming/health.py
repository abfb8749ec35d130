"""Streaming counts of failed and late fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, octet_length, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from touchline.feeds.parsing import FETCH_ORDER, deduplicate_responses
from touchline.functions.calendar import MICROS_PER_HOUR, utc_day, utc_hour
from touchline.functions.numbers import zero_if_null
from touchline.schemas import HISTORY_RESPONSES, Table
from touchline.session import staging
from touchline.sources import files
from touchline.sources.fetch import is_successful_response
from touchline.sources.versioned import VersionedTable
from touchline.streaming.runner import StreamRunner

_HEALTH_KEY = ("league_id", "hour_start")
_HEALTH_SCHEMA = (
    "league_id bigint, hour_start timestamp, responses bigint, failed bigint, late bigint,"
    " body_bytes bigint, last_landed_at timestamp"
)
_COUNT_COLUMNS = ("responses", "failed", "late", "body_bytes")
_SEEN_SCHEMA = "fetched_at timestamp, response_id bigint, batch string, fetch_day date"


class FeedHealth:
    """Counts distinct, failed and late (by over an hour) responses per league and fetch hour.

    Responses are counted however late they arrive, so a watermark cannot bound the streaming state.
    Deduplication keys are stored in `folder` instead, partitioned by fetch day. Each batch reads
    only the partitions for its own days and rewrites only the affected hours.
    """

    def __init__(
        self, spark: SparkSession, folder: str, source_table: Table = HISTORY_RESPONSES
    ):
        self._table = VersionedTable(spark, folder, _HEALTH_SCHEMA, _HEALTH_KEY)
        self._seen = f"{folder}/seen"
        self._responses = source_table

    def start(self, runner: StreamRunner) -> StreamingQuery:
        return runner.start(runner.read(self._responses), self.apply)

    def read(self) -> DataFrame:
        return self._table.read()

    def apply(self, responses: DataFrame, batch_label: str) -> None:
        """Process a micro-batch. Counts are written last and only once, so retries are idempotent."""
        if self._table.find(batch_label) is None:
            with staging(responses.sparkSession, "health") as stage:
                self._count(stage(_compute_response_metrics(responses)), batch_label)

    def _count(self, batch: DataFrame, batch_label: str) -> None:
        new_responses = self._unseen(batch, batch_label)
        seen_keys = batch.select(
            *FETCH_ORDER, lit(batch_label).alias("batch"), "fetch_day"
        )
        seen_keys.write.parquet(self._seen, mode="append", partitionBy="fetch_day")

        existing_totals = self._table.read().join(
            new_responses, list(_HEALTH_KEY), "left_semi"
        )
        hourly_groups = existing_totals.unionByName(
            new_responses.select(*existing_totals.columns)
        ).groupBy(*_HEALTH_KEY)
        sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        self._table.add(
            hourly_groups.agg(
                *sum_exprs, F.max("last_landed_at").alias("last_landed_at")
            ),
            batch_label,
        )

    def _unseen(self, batch: DataFrame, batch_label: str) -> DataFrame:
        spark = batch.sparkSession
        if not files.exists(spark, self._seen):
            return batch
        fetch_days = batch.agg(collect_set("fetch_day")).first()[0]
        seen_keys = spark.read.schema(_SEEN_SCHEMA).parquet(self._seen)
        previous_keys = seen_keys.where(
            col("fetch_day").isin(fetch_days) & (col("batch") != batch_label)
        )
        return batch.join(previous_keys, list(FETCH_ORDER), "left_anti")


def _compute_response_metrics(responses: DataFrame) -> DataFrame:
    """Return one metrics row per distinct response, dropping bodies before the shuffle."""
    delay_micros = unix_micros("landed_at") - unix_micros("fetched_at")
    return deduplicate_responses(
        responses.select(
            *FETCH_ORDER,
            utc_day(col("fetched_at")).alias("fetch_day"),
            "league_id",
            utc_hour(col("fetched_at")).alias("hour_start"),
            lit(1).alias("responses"),
            when(is_successful_response(), 0).otherwise(1).alias("failed"),
            when(delay_micros > MICROS_PER_HOUR, 1).otherwise(0).alias("late"),
            zero_if_null(octet_length("body")).alias("body_bytes"),
            col("landed_at").alias("last_landed_at"),
        )
    )
