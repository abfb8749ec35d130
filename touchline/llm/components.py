"""Connected components by star contraction (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from touchline.llm.frames import materialize
from touchline.operators.joins import attach


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given (`node`, `root`) edges, return one row per node with its component's minimum id.

    The node with the minimum id is omitted. The edge count never grows, and a high-degree node's
    neighbours are only aggregated or joined, never collected in a single task.
    """
    while True:
        edges_df = materialize(_orient_edges(edges_df), "links")
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return edges_df.where(col("node") != col("root")).select(*endpoints).distinct()


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, root, root, node) AS (node, root)")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(edges_df).groupBy("node")
    degrees_df = edges_by_node.agg(
        count("*").alias("degree"), F.min("root").alias("least")
    )
    return (
        degrees_df.where((col("least") < col("node")) & (col("degree") > 1)).count()
        == 0
    )


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return attach(
        edges_df,
        edges_df.groupBy("node").agg(F.min("root").alias("least")),
        ["node"],
        "inner",
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace the parent in each edge with its own smallest parent, if it has one."""
    min_parents_df = edges_df.groupBy(col("node").alias("root")).agg(
        F.min(edges_df.root).alias("least")
    )
    return attach(edges_df, min_parents_df, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return _with_min_neighbour(edges_df).select(
        source_node.alias("node"), col("least").alias("root")
    )
