"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from touchline.functions.nulls import all_not_null
from touchline.operators.partitioning import repartition_by_row_count

MAX_BROADCAST_ROWS = 500_000

# Maximum Bloom filter size in 64-bit words. Gives about 3% false positives at two million values.
SIEVE_WORDS = 2**18


def attach(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of `lookup`, which has one row per key, using a null-safe join.

    Use this instead of a plain join when `lookup` was just aggregated by the join key. A plain
    join would reuse that partitioning, and adaptive query execution splits a skewed partition only
    when both sides come directly from a shuffle. The null-safe condition forces new shuffles for
    the join. Spark can still broadcast a small lookup.
    """
    aliases = {name: f"_lookup_{name}" for name in on}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def may_broadcast(
    spark: SparkSession, row_count: int, limit: int = MAX_BROADCAST_ROWS
) -> bool:
    """Return whether `row_count` narrow rows can be broadcast; False if auto-broadcast is off."""
    return (
        row_count <= limit
        and spark.conf.get("spark.sql.autoBroadcastJoinThreshold")[0] != "-"
    )


def broadcast_if_small(
    df: DataFrame, row_count: int, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `row_count` allows, or return it unchanged."""
    return broadcast(df) if may_broadcast(df.sparkSession, row_count, limit) else df


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling it, into those whose `column` may be in `keys` and the rest.

    The Bloom filter has a bounded size. It has no false negatives, even for null, and its false
    positive rate rises as it fills. All rows pass if auto-broadcast is off.
    """
    if not may_broadcast(rows.sparkSession, SIEVE_WORDS, SIEVE_WORDS):
        return rows, rows.where(lit(False))
    word_index = pmod(xxhash64(column), lit(SIEVE_WORDS))
    bitmask = expr(
        " | ".join(f"shiftleft(1L, hash(`{column}`, {seed}))" for seed in range(4))
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.where(may_match).select(*rows.columns), joined.where(
        ~may_match
    ).select(*rows.columns)


def split_by_keys(
    rows: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the semi join and anti join of `rows` with `keys`, which has `key_count` rows.

    If `keys` is too large to broadcast, only rows that pass a Bloom filter on the first key column
    are shuffled, and both results reuse that shuffle.
    """
    key_cols = keys.columns
    if may_broadcast(rows.sparkSession, key_count):
        keys = broadcast(keys)
        return rows.join(keys, key_cols, "left_semi"), rows.join(
            keys, key_cols, "left_anti"
        )

    # Split off null keys first, or only the semi join would drop them, preventing shuffle reuse.
    candidates, pruned = split_by_bloom_filter(
        rows.where(all_not_null(*key_cols)), keys, key_cols[0]
    )
    candidates = repartition_by_row_count(candidates, key_cols, key_count)
    keys = repartition_by_row_count(
        keys.where(all_not_null(*key_cols)), key_cols, key_count
    ).distinct()
    # Spark would push a semi or anti join below the repartition and shuffle the rows twice.
    joined = candidates.join(
        keys.withColumn("_wanted", lit(True)).hint("merge"), key_cols, "left"
    )
    matched = joined.where(all_not_null("_wanted")).drop("_wanted")
    unmatched = (
        joined.where(~all_not_null("_wanted")).drop("_wanted").unionByName(pruned)
    )
    return matched, unmatched.unionByName(rows.where(~all_not_null(*key_cols)))
