"""Partition sizing by compute and memory cost, for which compressed size is a poor proxy."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

# Sorting or grouping this many rows of a few dozen columns takes less than 100 MB.
ROWS_PER_TASK = 250_000


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits across all cores; otherwise skip the shuffle.

    For example, JSON bodies compress so well that a file too small to split is slow to parse.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() > cores else df.repartition(cores)


def spread_by(rows: DataFrame, key: Column) -> DataFrame:
    """Repartition by `key` with an explicit count so AQE does not coalesce small partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def repartition_by_row_count(
    rows: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `key`, scaling the partition count with the estimated `row_count`.

    A subsequent window, join or aggregation on that key needs no further shuffle. Input that fits
    in a single task is returned unchanged.
    """
    if row_count <= ROWS_PER_TASK:
        return rows
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, math.ceil(row_count / ROWS_PER_TASK)), *key
    )
