"""Ridge regression with one effect per entity, for more entities than fit on one machine.

Spark ML keeps a model's coefficients in one vector. Here they are stored as DataFrame rows, and
the normal equations are solved by conjugate gradients in the single-reduction form of Chronopoulos
and Gear (1989), which takes one Spark action per iteration.

An *inner* entity appears only on the left and has all its pairs in one block, so its effect can be
derived from those of its paired entities. Inner entities are eliminated exactly (a Schur
complement), so the solver iterates over the outer ones only: for example, the opponents rather
than the far more numerous players.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    dense_rank,
    every,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
)

from touchline.functions.nulls import all_not_null
from touchline.operators.joins import attach, may_broadcast
from touchline.operators.partitioning import repartition_by_row_count
from touchline.session import checkpointed

_STATE_COLUMNS = (
    "rows",
    "total",
    "diagonal",
    "effect",
    "residual",
    "direction",
    "curvature",
)

# A block has up to 2 ** _BLOCK_BITS pairs.
_BLOCK_BITS = 14

# Matrix-vector product: maps (`other`, `correction`) rows to unsummed (`entity`, `image`) terms.
MatVec = Callable[[DataFrame], DataFrame]


def fit_paired_effects(
    observations: DataFrame,
    sign: int,
    penalty: float,
    tolerance: float = 1e-8,
    max_iter: int = 500,
) -> DataFrame:
    """Fit `value` = mean + effect[`left`] + `sign` * effect[`right`] by penalised least squares.

    Returns one row per `entity` with its `effect`, its number of `rows`, the `total` of their
    values, and the overall `mean`. Iterates until no entity's preconditioned residual exceeds
    `tolerance` in absolute value.
    """
    # A block holds the pairs of a few adjacent `left` entities, so it references far fewer
    # entities than it has pairs, and a hot key is spread over many blocks.
    pairs = checkpointed(
        observations.groupBy("left", "right")
        .agg(count("*").alias("rows"), F.sum("value").cast("double").alias("total"))
        .repartitionByRange("left", "right")
        .sortWithinPartitions("left", "right")
        .withColumn("block", shiftright(monotonically_increasing_id(), _BLOCK_BITS))
    )
    size, mean = pairs.agg(
        count("*"), try_divide(F.sum("total"), F.sum("rows"))
    ).first()
    unpivoted = pairs.withColumn("whole", all_not_null("left", "right")).selectExpr(
        f"stack(2, left, 1, whole, right, {sign:d}, false) AS (entity, side, on_left)",
        "*",
    )
    entities = unpivoted.groupBy("entity").agg(
        F.sum("rows").alias("rows"),
        F.sum("total").alias("total"),
        (F.sum("rows") + float(penalty)).alias("diagonal"),
        F.sum(col("side") * (col("total") - col("rows") * mean)).alias("residual"),
        (every("on_left") & (F.min("block") == F.max("block"))).alias("is_inner"),
        *[lit(0.0).alias(name) for name in ("effect", "direction", "curvature")],
    )
    if mean is not None:
        weighted = pairs.select(
            "block", "left", "right", (sign * col("rows")).alias("weight")
        )
        entities = _solve(checkpointed(entities), weighted, size, tolerance, max_iter)
    global_mean = lit(mean).cast("double").alias("mean")
    return entities.select("entity", "rows", "total", "effect", global_mean)


def _solve(
    entities: DataFrame, pairs: DataFrame, size: int, tolerance: float, max_iter: int
) -> DataFrame:
    """Eliminate the inner entities, solve the reduced system, then back-substitute."""
    inner = entities.where("is_inner")
    outer = entities.where("NOT is_inner")
    pivots = inner.selectExpr(
        "entity AS left", "diagonal AS divisor", "residual AS demand"
    )
    pairs = checkpointed(attach(pairs, pivots.hint("merge"), ["left"]))
    indirect = pairs.where(all_not_null("divisor"))
    direct = pairs.where(~all_not_null("divisor"))

    rhs_updates = indirect.selectExpr(
        "right AS entity", "-weight * demand / divisor AS residual"
    )
    state = checkpointed(
        outer.unionByName(rhs_updates, allowMissingColumns=True)
        .groupBy("entity")
        .agg(*[F.sum(name).alias(name) for name in _STATE_COLUMNS])
    )
    # A direct pair gives two symmetric matrix entries. Eliminating an inner entity (`via`) couples
    # all the entities paired with it.
    symmetric_entries = "stack(2, left, right, right, left) AS (entity, other)"
    schur_columns = ("right AS entity", "right AS other", "left AS via", "divisor")
    couplings = direct.selectExpr("block", "weight", symmetric_entries).unionByName(
        indirect.selectExpr("block", "weight", *schur_columns), allowMissingColumns=True
    )
    with _prepare_matvec(couplings, size, state.count()) as matvec:
        state = _iterate_until_converged(state, matvec, tolerance, max_iter)

    outer_effects = state.selectExpr("entity AS right", "effect").hint("merge")
    outer_terms = (
        attach(indirect.select("left", "right", "weight"), outer_effects, ["right"])
        .groupBy(col("left").alias("entity"))
        .agg(F.sum(col("weight") * col("effect")).alias("explained"))
    )
    effect = (col("residual") - col("explained")) / col("diagonal")
    inner_effects = inner.join(outer_terms.hint("merge"), "entity").withColumn(
        "effect", effect
    )
    return state.unionByName(inner_effects, allowMissingColumns=True)


@contextmanager
def _prepare_matvec(couplings: DataFrame, size: int, entities: int) -> Iterator[MatVec]:
    """Yield a function that multiplies `couplings` by a vector without reshuffling the matrix.

    The matrix entries are partitioned by block once and cached. A small vector is broadcast. For a
    large vector, each block receives one array containing only the values it needs.
    """
    slot = dense_rank().over(Window.partitionBy("block").orderBy("other")) - 1
    blocks = repartition_by_row_count(couplings.repartition("block"), ["block"], size)
    blocks = (
        blocks.withColumn("slot", slot).sortWithinPartitions("block", "via").persist()
    )
    routing_table = blocks.select("block", "slot", "other").distinct().persist()

    def join_vector(vector: DataFrame) -> DataFrame:
        if may_broadcast(couplings.sparkSession, entities):
            return blocks.join(broadcast(vector), "other")
        values = sort_array(collect_list(struct("slot", "correction")))["correction"]
        slices = (
            routing_table.join(vector, "other")
            .groupBy("block")
            .agg(values.alias("values"))
        )
        return blocks.join(slices, "block").withColumn(
            "correction", expr("values[slot]")
        )

    def matvec(vector: DataFrame) -> DataFrame:
        term = col("weight") * col("correction")
        inner_sum = F.sum(term).over(Window.partitionBy("block", "via"))
        product = when(
            all_not_null("via"), -col("weight") * inner_sum / col("divisor")
        ).otherwise(term)
        return join_vector(vector).select("entity", product.alias("image"))

    try:
        # Materialise the cache: only then does Spark know its partitioning and sort order.
        blocks.count()
        yield matvec
    finally:
        routing_table.unpersist()
        blocks.unpersist()


def _iterate_until_converged(
    state: DataFrame, matvec: MatVec, tolerance: float, max_iter: int
) -> DataFrame:
    correction = col("residual") / col("diagonal")
    metric_exprs = (
        F.sum(col("residual") * correction).alias("size"),
        F.sum(col("image") * correction).alias("energy"),
        F.max(F.abs(correction)).alias("worst"),
    )
    agg_exprs = [F.sum(name).alias(name) for name in (*_STATE_COLUMNS, "image")]
    gamma = alpha = None
    for _ in range(max_iter):
        # `image` is the system matrix times the corrections; its diagonal term equals the residual.
        terms = matvec(
            state.select(col("entity").alias("other"), correction.alias("correction"))
        )
        observation = Observation()
        state = checkpointed(
            state.withColumn("image", col("residual"))
            .unionByName(terms, allowMissingColumns=True)
            .groupBy("entity")
            .agg(*agg_exprs)
            .observe(observation, *metric_exprs)
        )
        metrics = observation.get
        if metrics["worst"] <= tolerance:
            return state

        beta = metrics["size"] / gamma if gamma else 0.0
        gamma = metrics["size"]
        alpha = gamma / (metrics["energy"] - (beta * gamma / alpha if alpha else 0.0))
        direction = correction + beta * col("direction")
        curvature = col("image") + beta * col("curvature")
        state = state.withColumns(
            {
                "direction": direction,
                "curvature": curvature,
                "effect": col("effect") + alpha * direction,
                "residual": col("residual") - alpha * curvature,
            }
        )
    raise RuntimeError(f"The effects did not converge in {max_iter} steps.")
