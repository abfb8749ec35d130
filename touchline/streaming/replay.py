"""Replay of historical data through a streaming job, to rebuild its tables or test it."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.joins import attach, may_broadcast
from touchline.schemas import Table
from touchline.session import staged
from touchline.sources.dataset import RESPONSE_WRITE_OPTIONS, Dataset
from touchline.streaming.runner import StreamRunner

StartJob = Callable[[StreamRunner], StreamingQuery]


def replay(
    df: DataFrame, table: Table, start_job: StartJob, folder: str, waves: int = 3
) -> None:
    """Replay the rows of `df` through a streaming job, unchanged and in `arrival` order.

    Rows are written under `folder` in `waves` batches of roughly equal size. After each batch, the
    job restarts from its checkpoint and processes all available data, as it would under a scheduler.
    """
    landing = Dataset(df.sparkSession, f"{folder}/landing")
    runner = StreamRunner(landing, f"{folder}/checkpoint")
    arrival_micros = unix_micros("arrival")

    percentiles = [i / waves for i in range(1, waves + 1)]
    batch_cutoffs = (
        df.agg(percentile_approx(arrival_micros, percentiles)).first()[0] or []
    )
    for cutoff in sorted(set(batch_cutoffs)):
        landing.append(table, df.where(arrival_micros <= cutoff))
        start_job(runner).awaitTermination()
        df = df.where(arrival_micros > cutoff)


def with_arrival_time(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add an `arrival` column copied from `timestamp_col`."""
    return df.withColumn("arrival", col(timestamp_col))


def with_pull_arrival_time(responses: DataFrame) -> DataFrame:
    """Set `arrival` to the latest `landed_at` in each pull, so its responses are replayed together.

    Arrival times are either broadcast or joined once into a staged copy, so the result can be read
    for every replay batch without shuffling response bodies.
    """
    pull_arrivals = staged(
        responses.groupBy("pull_id").agg(F.max("landed_at").alias("arrival")), "pulls"
    )
    if may_broadcast(responses.sparkSession, pull_arrivals.count()):
        return attach(responses, broadcast(pull_arrivals), ["pull_id"])
    return staged(
        attach(responses, pull_arrivals, ["pull_id"]),
        "arrivals",
        **RESPONSE_WRITE_OPTIONS,
    )
