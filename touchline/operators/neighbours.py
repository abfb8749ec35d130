"""Sort-based approximate nearest neighbour search for low-dimensional data.

Points that are close in space are close along some shifted copy of a Z-order curve (Chan, 2002).
Points are sorted along several such curves, and each is compared only with those in a fixed window
around it. The work per point is constant, even in dense regions or with many duplicate points.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    conv,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
)

from touchline.operators.partitioning import spread_by
from touchline.operators.ranking import with_position

_ROWS_PER_CHUNK = 2048


def find_nearest_neighbours(
    points: DataFrame,
    group_col: str,
    key_col: str,
    features: Sequence[str],
    count: int,
    window: int = 32,
) -> DataFrame:
    """Find `count` approximate nearest neighbours for each key within its group.

    Each result row has the `neighbour` key, its rank (`place`) and its exact `distance`. A point is
    compared with `window` points on either side along each curve, so the result is exact for
    smaller groups. `group_col` and `key_col` must be non-null integer columns. `points` is read
    several times, so checkpoint it first.
    """
    if not 1 <= len(features) <= 5:
        raise ValueError("Curves serve for one to five axes.")
    if not count <= window <= _ROWS_PER_CHUNK:
        raise ValueError(f"The reach must lie between the count and {_ROWS_PER_CHUNK}.")

    def search(chunk: pa.Table) -> pa.Table:
        return _search_chunk(chunk.sort_by("position"), features, count, window)

    # Rows near a chunk boundary are replicated to the adjacent chunk, as candidates only.
    chunk_range = [
        floor((col("position") + step) / _ROWS_PER_CHUNK) for step in (-window, window)
    ]
    nearest = F.slice(
        sort_array(collect_set(struct("distance", "neighbour"))), 1, count
    )
    return (
        _index_by_z_order(
            points.withColumnsRenamed({group_col: "group", key_col: "key"}), features
        )
        .withColumn("stretch", explode(sequence(*chunk_range)))
        .transform(spread_by, col("stretch"))
        .groupBy("stretch")
        .applyInArrow(search, "key bigint, neighbour bigint, distance double")
        .groupBy(col("key").alias(key_col))
        .agg(nearest.alias("nearest"))
        .select(key_col, posexplode("nearest").alias("index", "found"))
        .select(
            key_col,
            (col("index") + 1).alias("place"),
            "found.neighbour",
            "found.distance",
        )
    )


def _index_by_z_order(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replicate the points once per curve and number them by curve, group and Z-order."""
    coordinates = array(*features)
    bounds = points.agg(
        F.min(array_min(coordinates)), F.max(array_max(coordinates))
    ).first()
    low, high = (bound or 0.0 for bound in bounds)
    num_curves = len(features) + 1
    bits = min(60 // len(features), 24)

    def quantise(feature: str) -> Column:
        shifted = (col(feature) - low) / (high - low or 1.0) + col("curve") / num_curves
        return floor(shifted * 2 ** (2 * bits - 1))

    cells = [quantise(feature) for feature in features]
    return (
        points.withColumn("curve", explode(lit(list(range(num_curves)))))
        .select(
            "curve",
            "group",
            _interleave_bits([shiftright(cell, bits) for cell in cells]).alias(
                "coarse"
            ),
            _interleave_bits([cell.bitwiseAND(2**bits - 1) for cell in cells]).alias(
                "fine"
            ),
            col("key").cast("bigint"),
            *features,
        )
        .transform(
            with_position, ["curve", "group", "coarse", "fine", "key"], "position"
        )
        .drop("coarse", "fine")
    )


def _interleave_bits(values: Sequence[Column]) -> Column:
    """Interleave bits into a Morton code. Parsing binary digits in base 2 ** n spaces them n apart."""
    spaced = [
        conv(F.bin(value), 2 ** len(values), 10).cast("bigint") for value in values
    ]
    return sum(shiftleft(bits, offset) for offset, bits in enumerate(spaced))


def _search_chunk(
    chunk: pa.Table, features: Sequence[str], count: int, window: int
) -> pa.Table:
    keys, curves, groups = (
        chunk[name].to_numpy() for name in ("key", "curve", "group")
    )
    is_query = (
        chunk["position"].to_numpy() // _ROWS_PER_CHUNK == chunk["stretch"].to_numpy()
    )
    queries = np.flatnonzero(is_query)[:, None]
    unclipped = queries + np.r_[-window:0, 1 : window + 1]
    candidates = unclipped.clip(0, len(keys) - 1)

    coordinates = [chunk[feature].to_numpy() for feature in features]
    squared_distances = sum(
        (values[candidates] - values[queries]) ** 2 for values in coordinates
    )
    comparable = (curves[candidates] == curves[queries]) & (
        groups[candidates] == groups[queries]
    )
    distances = np.where(
        comparable & (unclipped == candidates), np.sqrt(squared_distances), np.inf
    )
    nearest = np.lexsort((keys[candidates], distances))[:, :count]
    distances, candidates = (
        np.take_along_axis(values, nearest, 1) for values in (distances, candidates)
    )
    is_valid = np.isfinite(distances)
    return pa.table(
        {
            "key": np.broadcast_to(keys[queries], is_valid.shape)[is_valid],
            "neighbour": keys[candidates][is_valid],
            "distance": distances[is_valid],
        }
    )
