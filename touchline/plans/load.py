"""Load landed responses into a single stored table."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from touchline.feeds.parsing import FETCH_ORDER
from touchline.feeds.payloads import Feed
from touchline.feeds.rows import accepted_versions, build_candidate_rows, rejected_pulls
from touchline.functions.nulls import all_not_null
from touchline.operators.joins import broadcast_if_small, may_broadcast, split_by_keys
from touchline.operators.partitioning import repartition_by_row_count
from touchline.operators.upsert import BatchStats, measure_batch, upsert
from touchline.schemas import Table
from touchline.session import COMPRESSION_OPTIONS, run_concurrently, staged, staging
from touchline.sources.store import Store
from touchline.sources.versioned import Version, VersionedTable

_log = logging.getLogger(__name__)


def load(
    store: Store, feed: Feed, responses: DataFrame, label: str | None = None
) -> Version:
    """Validate `responses` and atomically upsert their records into the feed's table.

    An entire pull is rejected if it contains an invalid response, a duplicate key or an unresolved
    id. Rejected pulls are logged to `Store.rejected_pulls`, do not block other pulls, and are
    retried whenever they appear in the input.

    Each response is applied only once, because the ids in an old one may since have been
    reassigned. Pulls with no new responses are skipped before parsing.
    """
    applied = store.applied_responses(feed.table)
    response_key = list(FETCH_ORDER)
    new_ids = responses.select("pull_id", *response_key)
    with staging(store.spark, "load") as stage:
        if is_incremental := applied.exists():
            new_ids = stage(new_ids.join(applied.read(), response_key, "left_anti"))
            unapplied = broadcast_if_small(new_ids, new_ids.count())
            responses = responses.join(
                unapplied.select("pull_id"), "pull_id", "left_semi"
            )

        candidates = stage(build_candidate_rows(responses, feed, store, stage))
        invalid_pulls = rejected_pulls(candidates, feed.table)
        rejected = _log_rejections(
            store.rejection_log(feed.table), invalid_pulls, new_ids, label
        )
        versions = accepted_versions(
            candidates, broadcast_if_small(rejected, rejected.count())
        )
        if is_incremental:
            versions = versions.join(unapplied, response_key, "left_semi")

        table_version = _write(store, feed.table, versions, label)
        # Recorded last: a load that fails earlier is rerun, which change tracking makes idempotent.
        applied.add(new_ids.join(rejected, "pull_id", "left_anti"), label)
    return table_version


def preview_load(store: Store, feed: Feed, responses: DataFrame) -> DataFrame:
    """Return the rows `load` would change, each with its `action`, without modifying the store."""
    candidates = staged(
        build_candidate_rows(responses, feed, store),
        "candidates",
        **COMPRESSION_OPTIONS,
    )
    # Materialise the rejections so Spark knows they are small before it shuffles any candidates.
    rejected = staged(rejected_pulls(candidates, feed.table), "refusals")
    versions = accepted_versions(candidates, rejected)
    applied = store.applied_responses(feed.table).read()
    versions = versions.join(applied, list(FETCH_ORDER), "left_anti")
    key = list(feed.table.key)
    stats = measure_batch(candidates.where(all_not_null(*key)), key)
    matched, _ = split_by_keys(
        store.read_with_marks(feed.table), versions.select(*key), stats.size
    )
    versions = _copartition_with_stored(versions, key, stats)
    merged = upsert(matched, versions, key, stats.crowded)
    return merged.where(all_not_null("action")).select(*feed.table.columns, "action")


def _log_rejections(
    log: VersionedTable, rejected: DataFrame, attempted: DataFrame, label: str | None
) -> DataFrame:
    """Log and return the `rejected` pulls, clearing old rejections of other `attempted` pulls."""
    if log.exists():
        active = log.read().where(all_not_null("reason")).select("pull_id")
        cleared = active.join(attempted, "pull_id", "left_semi").join(
            rejected, "pull_id", "left_anti"
        )
        rejected = rejected.unionByName(cleared, allowMissingColumns=True)
    return log.read_versions(log.add(rejected, label)).where(all_not_null("reason"))


def _write(
    store: Store, table: Table, versions: DataFrame, label: str | None
) -> Version:
    """Upsert `versions` into only the matching stored rows, and write the affected rows.

    Changes are appended as deltas until too many accumulate. The table is then compacted by also
    copying the unmatched rows, mostly without a shuffle, so reads are as cheap as plain Parquet.
    """
    stored = store.read_with_marks(table)
    target = store.table(table)
    key = list(table.key)
    jobs = partial(measure_batch, versions, key), target.room_for_changes
    stats, delta_capacity = run_concurrently(store.spark, lambda job: job(), jobs)
    keys = versions.select(*key)
    versions = _copartition_with_stored(versions, key, stats)
    if stats.size > delta_capacity:
        matched, unmatched = split_by_keys(stored, keys, stats.size)
        merged = upsert(matched, versions, key, stats.crowded)
        table_version = target.replace(
            merged, label, kept=unmatched.withColumn("action", lit(None))
        )
    else:
        matched, _ = split_by_keys(stored.where(stats.in_range), keys, stats.size)
        table_version = target.add(
            upsert(matched, versions, key, stats.crowded, only_moved=True), label
        )
    _log.info("Applied %d records and wrote %s", stats.size, table_version.path)
    return table_version


def _copartition_with_stored(
    versions: DataFrame, key: list[str], stats: BatchStats
) -> DataFrame:
    """Partition `versions` like the stored rows from `split_by_keys` to avoid another shuffle."""
    if stats.crowded or may_broadcast(versions.sparkSession, stats.size):
        return versions
    return repartition_by_row_count(versions, key, stats.size)
