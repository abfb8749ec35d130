"""Market basket analysis: counting co-occurring items, such as players in squads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    posexplode,
    size,
    sort_array,
    when,
)

from touchline.operators.joins import attach


def find_frequent_pairs(
    df: DataFrame, basket_col: str, item_col: str, min_baskets: int
) -> DataFrame:
    """Find all pairs `item_a` < `item_b` with a support count (`together`) of `min_baskets` or more.

    `df` has one row per basket and item and is read several times, so checkpoint it first.
    `baskets_a` and `baskets_b` count the baskets that contain each item.

    Pairs are generated within each basket, so the work per basket is fixed (105 pairs for a squad
    of 15) and popular items cause no skew. Two optimisations reduce the work without changing the
    result. Infrequent items are pruned, as they cannot be part of a frequent pair. Also, a frequent
    pair must occur outside the `min_baskets - 1` largest baskets, so those are never exploded into
    pairs: they only add to the counts of pairs found elsewhere.
    """
    largest_baskets = (
        df.groupBy(basket_col)
        .count()
        .orderBy(desc("count"), basket_col)
        .limit(min_baskets - 1)
        .collect()
    )
    is_large = col(basket_col).isin([row[basket_col] for row in largest_baskets])
    frequent_items = (
        df.groupBy(item_col)
        .agg(
            count("*").alias("baskets"),
            collect_list(when(is_large, col(basket_col))).alias("large"),
        )
        .where(col("baskets") >= min_baskets)
    )
    later_items = F.slice("items", col("index") + 2, size("items"))
    pairs = (
        attach(
            df.where(~is_large),
            frequent_items.select(item_col),
            [item_col],
            "left_semi",
        )
        .groupBy(basket_col)
        .agg(sort_array(collect_list(item_col)).alias("items"))
        .select("items", posexplode("items").alias("index", "item_a"))
        .select("item_a", explode(later_items).alias("item_b"))
        .groupBy("item_a", "item_b")
        .count()
    )
    for side in "ab":
        columns = (f"item_{side}", f"baskets_{side}", f"large_{side}")
        pairs = attach(pairs, frequent_items.toDF(*columns), columns[:1])
    support = col("count") + size(array_intersect("large_a", "large_b"))
    return pairs.select(
        "item_a", "item_b", support.alias("together"), "baskets_a", "baskets_b"
    ).where(col("together") >= min_baskets)
