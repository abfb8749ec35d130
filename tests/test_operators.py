"""Tests comparing the generic operators with Python and NumPy reference implementations."""

import random
import statistics
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct, xxhash64

from tests.building import settings, values
from touchline.operators import ridge
from touchline.operators.baskets import find_frequent_pairs
from touchline.operators.neighbours import find_nearest_neighbours
from touchline.operators.ranking import medians, with_position, with_rank
from touchline.operators.ridge import fit_paired_effects
from touchline.operators.sequences import collapse_runs, with_previous
from touchline.session import checkpointed


@pytest.fixture
def draw() -> random.Random:
    return random.Random(5)


def test_ranks_are_correct_across_buckets_and_for_null_group(spark, draw):
    scores = [-(2**40), -65_537, -65_536, -1, 0, 1, 65_535, 65_536, 2**33]
    rows = [(n, draw.choice([None, 1, 2]), draw.choice(scores)) for n in range(200)]
    ranked_df = with_rank(
        spark.createDataFrame(rows, "n int, g int, s bigint"), ["g"], "s", "rank"
    )
    expected = [
        (n, 1 + sum(other_g == g and other_s > s for _, other_g, other_s in rows))
        for n, g, s in rows
    ]
    assert values(ranked_df, "n rank") == expected


def test_positions_are_contiguous_across_partitions(spark):
    df = spark.range(300_000, numPartitions=5).withColumn("noise", xxhash64("id"))
    indexed_df = with_position(df, ["noise"], "position")
    assert indexed_df.rdd.getNumPartitions() > 1
    assert indexed_df.toArrow().sort_by("noise")["position"].to_pylist() == list(
        range(300_000)
    )


def test_medians_of_odd_and_even_counts(spark, draw):
    groups = {size: [draw.randint(-3, 3) for _ in range(size)] for size in range(1, 30)}
    rows = [
        (size, value) for size, samples in groups.items() for value in [*samples, None]
    ]
    medians_df = medians(
        spark.createDataFrame(rows, "g int, v int"), ["g"], "v", "median"
    )
    assert values(medians_df) == [
        (size, statistics.median(samples)) for size, samples in groups.items()
    ]


@pytest.mark.parametrize("block_size", [1, 2, 7, 1000])
def test_lag_and_runs_are_correct_across_block_boundaries(spark, draw, block_size):
    series = {
        key: [draw.choice([None, 1, 1, 2]) for _ in range(40 // key)]
        for key in (1, 3, 40)
    }
    rows = [
        (key, t, v, 1)
        for key, sequence in series.items()
        for t, v in enumerate(sequence)
    ]
    df = spark.createDataFrame(
        draw.sample(rows, len(rows)), "k int, t int, v int, n int"
    )
    block = floor(col("t") / block_size)

    lagged_df = with_previous(df, ["k"], ["t"], struct("t"), block)
    actual = values(lagged_df.withColumn("before", col("previous.t")), "k t before")
    assert actual == [(key, t, t - 1 if t else None) for key, t, _, _ in rows]

    runs_df = collapse_runs(df, ["k"], ["t"], ["v"], {"n": F.sum}, block)
    assert values(runs_df, "k run v n") == [
        (key, run_number, value, len(list(run)))
        for key in series
        for run_number, (value, run) in enumerate(groupby(series[key]), 1)
    ]


@pytest.mark.parametrize("min_baskets", [1, 2, 3])
def test_frequent_pair_counts_include_large_baskets(spark, draw, min_baskets):
    baskets = [
        range(40),
        range(0, 40, 2),
        *[draw.sample(range(30), 5) for _ in range(25)],
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pairs_df = find_frequent_pairs(
        spark.createDataFrame(rows, "b int, i int"), "b", "i", min_baskets
    )
    frequent_pairs = sorted(
        pair for pair, count in pair_counts.items() if count >= min_baskets
    )
    assert values(pairs_df) == [
        (a, b, pair_counts[a, b], item_counts[a], item_counts[b])
        for a, b in frequent_pairs
    ]


@pytest.mark.parametrize(
    ("sign", "broadcast_bytes"), [(-1, "10m"), (1, "10m"), (-1, -1)]
)
def test_paired_effects_solve_normal_equations(spark, draw, sign, broadcast_bytes):
    left_ids = draw.choices([0, *range(6)], k=90)
    rows = [(left, draw.randint(6, 11), draw.randint(-3, 9)) for left in left_ids]
    rows += [(7, 2, 4), (7, 8, -1)]
    design = np.zeros((len(rows), 12))
    for i, (left, right, _) in enumerate(rows):
        design[i, [left, right]] = 1, sign
    targets = np.array([value for _, _, value in rows])
    normal_matrix = design.T @ design + 3 * np.eye(12)
    expected = np.linalg.solve(normal_matrix, design.T @ (targets - targets.mean()))

    observations_df = spark.createDataFrame(rows, "left int, right int, value int")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        effects_df = fit_paired_effects(observations_df, sign, 3)
    assert dict(values(effects_df, "entity effect")) == pytest.approx(
        dict(enumerate(expected)), abs=1e-7
    )


def shuffled_rows(plan) -> int:
    """Count the shuffle records written by an executed plan, excluding those of cached inputs."""
    if (name := plan.nodeName()) == "AdaptiveSparkPlan":
        return shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    return records_written + sum(
        shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size())
    )


def test_solver_step_shuffles_vector_not_matrix_when_broadcast_is_disabled(
    spark, monkeypatch
):
    checkpoint_inputs = []
    monkeypatch.setattr(
        ridge,
        "checkpointed",
        lambda df: checkpoint_inputs.append(df) or checkpointed(df),
    )
    matches_df = spark.range(60_000).selectExpr(
        "id div 30 AS left", "-1 - id % 30 AS right"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        fit_paired_effects(
            matches_df.withColumn("value", col("left") % 7), 1, 3, tolerance=1e-3
        )
    assert (
        0
        < shuffled_rows(checkpoint_inputs[-1]._jdf.queryExecution().executedPlan())
        < 20_000
    )


def test_nearest_neighbours_handle_small_groups_and_duplicate_points(spark):
    collinear_points = [(1, key, float(key**2), 0.0) for key in range(3)]
    duplicate_points = [(3, key, 1.0, 1.0) for key in range(100, 3100)]
    singleton = (2, 50, 0.0, 0.0)
    points_df = spark.createDataFrame(
        [*collinear_points, singleton, *duplicate_points],
        "g int, k int, x double, y double",
    )
    actual = values(find_nearest_neighbours(points_df, "g", "k", ["x", "y"], count=4))

    assert actual[:6] == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 4.0),
        (1, 1, 0, 1.0),
        (1, 2, 2, 3.0),
        (2, 1, 1, 3.0),
        (2, 2, 0, 4.0),
    ]
    assert (
        len({(key, neighbour) for key, _, neighbour, _ in actual[6:]})
        == len(actual[6:])
        == 4 * len(duplicate_points)
    )
    assert all(
        key != neighbour >= 100 and distance == 0
        for key, _, neighbour, distance in actual[6:]
    )
