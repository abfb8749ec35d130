"""Keyed upsert with audit timestamps that advance only when a row's data changes."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    max_by,
    nullif,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from touchline.operators.sequences import with_previous

# Metadata stored with each row: the latest version applied, even if it changed nothing, and
# whether this upsert inserted the row, updated it, or neither (null). All may initially be null.
CHANGE_TRACKING_COLUMNS = {
    "last_seen_at": "timestamp",
    "last_response_id": "bigint",
    "action": "string",
}

# A key with more versions than this is a hot key, and its comparison is split across tasks.
HOT_KEY_THRESHOLD = 100_000

_MAX_RESPONSE_ID = 2**63 - 1


class BatchStats(NamedTuple):
    """Batch statistics used to choose a plan. The `in_range` predicate covers all batch keys."""

    size: int
    crowded: bool
    in_range: Column


def measure_batch(
    versions: DataFrame, key: Sequence[str], limit: int = HOT_KEY_THRESHOLD
) -> BatchStats:
    """Compute the row count and key range, and detect hot keys with over `limit` versions.

    A club that plays in every league is one such key. A frequent-items sketch detects it without a
    shuffle; the estimate only affects the choice of plan, never the result.
    """
    top_k = call_function("approx_top_k", xxhash64(*key), lit(1))
    key_col = col(key[0])
    size, top_keys, *bounds = versions.agg(
        count("*"), top_k, F.min(key_col), F.max(key_col)
    ).first()
    has_hot_key = any(item["count"] > limit for item in top_keys)
    return BatchStats(size, has_hot_key, key_col.between(*bounds))


def upsert(
    stored: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    has_hot_key: bool = False,
    only_moved: bool = False,
) -> DataFrame:
    """Upsert `versions` into `stored` as if sequentially, by `fetched_at` and then `response_id`.

    `versions` holds those two columns and the data columns; `stored` and the result hold the data
    columns, `created_at`, `updated_at` and `CHANGE_TRACKING_COLUMNS`.

    - A version that is not newer than the last one applied to its row is ignored, so late and
      repeated loads are safe. If the tracking columns are null, `updated_at` is the last-seen time.
    - The latest version replaces the whole row, nulls included. Other rows are kept, unless
      `only_moved` restricts the result to the rows that a version was applied to.
    - `created_at` never changes. `updated_at` is the time of the last version that differed from
      the one before it, so a value that changes and then reverts still advances it.

    Stored rows are unioned with the versions and ordered by time, which takes one shuffle and no
    join. With `has_hot_key`, a key's versions are compared in one-second blocks in separate tasks.
    """
    data_columns = [
        name for name in versions.columns if name not in ("fetched_at", "response_id")
    ]
    values = struct(*[name for name in data_columns if name not in key]).alias("values")
    if has_hot_key:
        versions = versions.distinct()

    all_versions = stored.select(
        *key,
        values,
        coalesce("last_seen_at", "updated_at").alias("fetched_at"),
        coalesce("last_response_id", lit(_MAX_RESPONSE_ID)).alias("response_id"),
        "created_at",
        "updated_at",
    ).unionByName(
        versions.select(*key, values, "fetched_at", "response_id"),
        allowMissingColumns=True,
    )
    # Sort the stored row after its source version, which may now map to different values.
    order = ["fetched_at", "response_id", "is_stored"]
    lagged = with_previous(
        all_versions.withColumn("is_stored", col("updated_at").isNotNull()),
        key,
        order,
        value=col("values"),
        block=unix_seconds("fetched_at") if has_hot_key else None,
    )

    sort_key = struct(*order)
    has_changed = ~col("values").eqNullSafe(col("previous"))
    merged = lagged.groupBy(*key).agg(
        max_by("values", sort_key).alias("values"),
        F.max(sort_key).alias("newest"),
        F.max(when(col("is_stored"), sort_key)).alias("stored"),
        F.max(when(has_changed, sort_key)).alias("changed"),
        coalesce(F.max("created_at"), F.min("fetched_at")).alias("created_at"),
        F.max("updated_at").alias("updated_at"),
    )

    if only_moved:
        merged = merged.where(~col("newest.is_stored"))
    is_insert = col("stored").isNull()
    is_update = col("changed") > col("stored")
    updated_at = when(is_insert | is_update, col("changed.fetched_at"))
    return merged.select(
        *[name if name in key else f"values.{name}" for name in data_columns],
        "created_at",
        coalesce(updated_at, "updated_at").alias("updated_at"),
        col("newest.fetched_at").alias("last_seen_at"),
        nullif("newest.response_id", lit(_MAX_RESPONSE_ID)).alias("last_response_id"),
        when(is_insert, "insert").when(is_update, "update").alias("action"),
    )
