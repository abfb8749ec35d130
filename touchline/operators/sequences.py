"""Lag and gaps-and-islands operators that avoid sorting all of a key's rows in one task.

Both operators take a `block`: a non-null expression that is non-decreasing in the sort order, such
as the gameweek or a timestamp in whole seconds. Each block of a key is processed independently,
and the results are then merged across block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, count_if, lag, lead, lit, struct, when

from touchline.operators.partitioning import repartition_by_row_count

Aggregator = Callable[[str], Column]


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: Column,
    block: Column | None,
) -> DataFrame:
    """Add `previous`: the struct `value` of the key's preceding row, null for its first row.

    Passing `block=None` saves one shuffle, which suits keys that are known to have few rows.
    """
    if block is None:
        key_window = Window.partitionBy(*key).orderBy(*order)
        return df.withColumn("previous", lag(value).over(key_window))

    block_window = Window.partitionBy(*key, "_block").orderBy(*order)
    interior = lag(lit(True)).over(block_window) & lead(lit(True)).over(block_window)
    # Boundary rows get a null `_block`, so they share one window partition in the second pass.
    first_pass = df.withColumn("_block", block).withColumns(
        {
            "previous": lag(value).over(block_window),
            "_block": when(interior, col("_block")),
        }
    )
    previous = coalesce("previous", lag(value).over(block_window))
    return first_pass.withColumn("previous", previous).drop("_block")


def collapse_runs(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    same: Sequence[str],
    measures: Mapping[str, Aggregator],
    block: Column,
    row_count: int = 0,
) -> DataFrame:
    """Aggregate each run of a key's consecutive rows with equal `same` columns into one row.

    Runs are numbered from 1 in `run`. `measures` maps columns to `F.sum`, `F.min` or `F.max`, or
    any other aggregate that can be reapplied to its partial results. Pass `row_count`, or a bound
    on it, to scale the number of partitions with the input size.
    """
    value = struct(*same)
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]

    def merge_runs(
        input_df: DataFrame, group: Sequence[str], order_by: Sequence[str], run_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*group).orderBy(*order_by)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            repartition_by_row_count(input_df, group, row_count)
            .withColumn("_opens", ~value.eqNullSafe(lag(value).over(window)))
            .withColumn(run_col, count_if("_opens").over(cumulative_window).cast("int"))
            .groupBy(*group, run_col, *same)
            .agg(*agg_exprs)
        )

    partial_runs = merge_runs(
        df.withColumn("_block", block), [*key, "_block"], order, "_piece"
    )
    return merge_runs(partial_runs, key, ["_block", "_piece"], "run")
