"""Orchestrate the table loads for the daily refresh and for date-range backfills."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit

from touchline.feeds.payloads import (
    FEEDS,
    FIXTURE_FEED,
    HISTORY_FEED,
    PLAYER_FEED,
    Feed,
)
from touchline.functions.calendar import on_utc_days
from touchline.functions.nulls import all_not_null
from touchline.plans.load import load
from touchline.schemas import HISTORIES, Table
from touchline.session import create_empty_df, run_concurrently
from touchline.sources.dataset import Dataset
from touchline.sources.store import Store
from touchline.sources.versioned import VersionedTable

# Teams are loaded on demand rather than on a schedule, so backfills exclude them.
BACKFILLED_FEEDS = (FIXTURE_FEED, PLAYER_FEED, HISTORY_FEED)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshRun:
    """A completed multi-table load. Its results are read from the table versions it wrote."""

    store: Store
    run_id: str
    tables: Sequence[Table]

    def summary(self) -> DataFrame:
        """Return one row per table with its load metrics and row counts before and after."""
        return reduce(DataFrame.unionByName, map(self._summary_of, self.tables))

    def changes(self) -> DataFrame:
        """Return one change record for each row that the run inserted or updated."""
        return reduce(DataFrame.unionByName, map(self._changes_of, self.tables))

    def _written(self, table: VersionedTable) -> DataFrame:
        return table.read_versions(table.find(self.run_id))

    def _summary_of(self, table: Table) -> DataFrame:
        stored = self.store.table(table)
        # The three DataFrames share no columns, so one aggregation over their union counts each.
        dfs = (
            stored.read(as_of=stored.find(self.run_id)).select("updated_at"),
            self._written(stored).select("action").where(all_not_null("action")),
            self._written(self.store.rejection_log(table)).select("reason"),
        )
        insert_count = count_if(col("action") == "insert")
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), dfs
        ).agg(
            lit(table.name).alias("table_name"),
            (count("updated_at") - insert_count).alias("rows_before"),
            insert_count.alias("inserted"),
            count_if(col("action") == "update").alias("updated"),
            count("updated_at").alias("rows_after"),
            count("reason").alias("rejected_pulls"),
            F.max("updated_at").alias("last_updated_at"),
        )

    def _changes_of(self, table: Table) -> DataFrame:
        changed = self._written(self.store.table(table)).where(all_not_null("action"))
        return changed.select(
            lit(table.name).alias("table_name"),
            concat_ws(":", *table.key).alias("row_key"),
            "action",
            "created_at",
            "updated_at",
            "last_seen_at",
        )


def refresh(
    landing: Dataset,
    store: Store,
    run_id: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
    predicate: Column | None = None,
) -> RefreshRun:
    """Create missing tables and load the landed responses, optionally filtered by `predicate`.

    Loads are incremental: only new, late-arriving and previously rejected pulls are parsed.
    Histories load last, because their ids are looked up in the other tables. To resume an
    interrupted run, pass its `run_id` again: completed loads are skipped but still count in its
    summary. Rerunning under a new id is also idempotent.
    """
    run_id = run_id or uuid.uuid4().hex
    _log.info("Refreshing %s as run %s", store.folder, run_id)
    store.create_tables()

    def load_once(feed: Feed) -> None:
        if store.applied_responses(feed.table).find(run_id) is not None:
            return
        # If the run was interrupted just after writing this table, keep reporting that version.
        label = run_id if store.table(feed.table).find(run_id) is None else None
        if landing.has(feed.responses):
            responses = landing.responses(feed.responses)
        else:
            responses = create_empty_df(store.spark, feed.responses.schema)
        load(
            store,
            feed,
            responses if predicate is None else responses.where(predicate),
            label,
        )

    run_concurrently(
        store.spark, load_once, [feed for feed in feeds if feed.table is not HISTORIES]
    )
    run_concurrently(
        store.spark, load_once, [feed for feed in feeds if feed.table is HISTORIES]
    )
    return RefreshRun(store, run_id, [feed.table for feed in feeds])


def backfill(
    landing: Dataset,
    store: Store,
    first: date,
    last: date,
    run_id: str | None = None,
    feeds: Sequence[Feed] = BACKFILLED_FEEDS,
) -> RefreshRun:
    """Replay the responses fetched on UTC dates `first` to `last`, regardless of landing time.

    A pull is validated only on its responses within the range. Newer data is never overwritten.
    """
    if first > last:
        raise ValueError(f"The range starts on {first}, after its end on {last}.")
    in_range = on_utc_days(col("fetched_at"), first, last)
    return refresh(landing, store, run_id, feeds, in_range)
