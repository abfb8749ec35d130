"""Runner for streaming queries that write micro-batches to versioned tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.schemas import Table
from touchline.sources.dataset import Dataset

BatchWriter = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming job with the given source, checkpoint location and trigger interval.

    Without an `interval` such as `"5 minutes"`, the job processes all available data and stops,
    which suits scheduled runs. Restarting with the same `checkpoint` resumes where it left off.
    """

    landing: Dataset
    checkpoint: str
    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, table: Table) -> DataFrame:
        return self.landing.stream(table, self.files_per_batch)

    def start(
        self, stream: DataFrame, write_batch: BatchWriter, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call `write_batch` with each micro-batch and a label that is stable across retries."""

        def write_with_label(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_batch(batch, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(write_with_label)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
