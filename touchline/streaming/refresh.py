"""Incremental refresh of a stored table from a stream of responses."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.feeds.payloads import Feed
from touchline.operators.partitioning import ensure_min_partitions
from touchline.plans.load import load
from touchline.sources.store import Store
from touchline.streaming.runner import StreamRunner


def start_refresh(runner: StreamRunner, store: Store, feed: Feed) -> StreamingQuery:
    """Start a stream that applies the batch load logic to each micro-batch of responses.

    A pull's responses must arrive together, but pulls may arrive in any order. Each row tracks the
    latest response applied to it, so late, duplicate or retried batches never overwrite newer data,
    and the stream needs no watermark or state store.
    """
    store.create_tables()

    def load_batch(batch: DataFrame, batch_label: str) -> None:
        load(store, feed, ensure_min_partitions(batch), batch_label)

    return runner.start(runner.read(feed.responses), load_batch)
