"""Ranking, top-N and median operators for groups that are too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from touchline.operators.joins import attach
from touchline.session import checkpointed

# Scores are ranked in bands of 2 ** BAND_BITS consecutive values.
BAND_BITS = 12


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    name: str,
) -> DataFrame:
    """Return the first `count` rows of each group, numbered from 1 in column `name`.

    Ties beyond the limit are dropped. Spark pushes a limit of up to 1,000 down to every input
    partition before the shuffle, so only the top rows of a large group reach the window task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(name, row_number).where(col(name) <= count)


def first_ranks(
    rows: DataFrame,
    group: Sequence[str],
    score: str,
    count: int,
    name: str,
    direction: Callable[[str], Column] = asc_nulls_last,
) -> DataFrame:
    """Return the rows of each group that rank `count` or better by `score`, including ties.

    Tied rows share a rank, and any number of rows may tie, as all players do before the first
    transfer. Only the top scores are therefore ranked, then joined back to the input rows.
    """
    ranks = (
        top_n_per_group(
            rows.select(*group, score), group, [direction(score)], count, name
        )
        .groupBy(*group, score)
        .agg(F.min(name).cast("bigint").alias(name))
    )
    return attach(rows, ranks, [*group, score], "inner")


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest `order` values."""
    return top_n_per_group(rows, key, [desc(name) for name in order], 1, "_place").drop(
        "_place"
    )


def with_rank(
    rows: DataFrame, group: Sequence[str], score: str, name: str
) -> DataFrame:
    """Rank every row of a group by a non-null integer `score`, highest first, with gaps.

    A plain window would sort each group in one task. Instead, rows are counted per score, running
    totals are computed within score bands and then across bands, and the ranks are joined back.
    No task sees more than one band's scores or one group's band totals.
    """
    score_counts = (
        rows.groupBy(*group, score)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", shiftright(score, BAND_BITS))
    )
    band_offsets = (
        score_counts.groupBy(*group, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select(*group, "_band", _count_rows_above(group, "_band").alias("_above_band"))
    )
    score_offsets = score_counts.withColumn(
        "_above", _count_rows_above([*group, "_band"], score)
    )
    ranks = attach(score_offsets, band_offsets, [*group, "_band"]).select(
        *group, score, (col("_above_band") + col("_above") + 1).alias(name)
    )
    return attach(rows, ranks, [*group, score])


def _count_rows_above(group: Sequence[str], score: str) -> Column:
    window = Window.partitionBy(*group).orderBy(desc(score))
    return F.sum("_rows").over(window) - col("_rows")


def with_position(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 0-based row index by `order`, using a range sort to avoid a single partition."""
    sorted_df = checkpointed(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_part": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_part").agg(F.min(name), F.count("*")).collect()
    )
    offsets, position = {0: 0}, 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = position - first_id
        position += row_count
    offset_array = array(*[lit(offsets.get(i, 0)) for i in range(max(offsets) + 1)])
    return sorted_df.withColumn(name, col(name) + offset_array[col("_part")]).drop(
        "_part"
    )


def medians(rows: DataFrame, group: Sequence[str], value: str, name: str) -> DataFrame:
    """Compute the exact median per group of a low-cardinality column, such as points.

    Only a histogram is shuffled, and decimal inputs give decimal results. An even count gives the
    mean of the middle two values; nulls are ignored.
    """
    histogram = rows.where(col(value).isNotNull()).groupBy(*group, value).count()
    window = Window.partitionBy(*group)
    midpoint_offset = 2 * F.sum("count").over(window.orderBy(value)) - F.sum(
        "count"
    ).over(window)
    lower = F.min(when(col("_surplus") >= 0, col(value)))
    upper = F.min(when(col("_surplus") > 0, col(value)))
    return (
        histogram.withColumn("_surplus", midpoint_offset)
        .groupBy(*group)
        .agg(((lower + upper) / 2).alias(name))
    )
