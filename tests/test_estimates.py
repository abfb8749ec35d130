"""Check that sketch estimates are within their error bounds of exact counts and quantiles."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, rand

from tests.building import values
from tests.comparing import run_in_duckdb
from touchline.squads import queries
from touchline.squads.estimates import estimate_manager_reach, estimate_most_picked


def query_exact_values(sql: str, dataset) -> dict[tuple, object]:
    """Run a DuckDB query and return its last column, keyed by a tuple of the other columns."""
    rows = [
        tuple(row.values()) for row in run_in_duckdb(sql, dataset.folder).to_pylist()
    ]
    return {row[:-1]: row[-1] for row in rows}


def assert_near_quantile(
    estimate, sample: list, quantile: float, rank_error: float
) -> None:
    assert estimate in sample
    assert np.less(sample, estimate).sum() <= (quantile + rank_error) * len(sample) + 1
    assert (
        np.less_equal(sample, estimate).sum()
        >= (quantile - rank_error) * len(sample) - 1
    )


def test_manager_reach_is_within_error_bounds(spark, large):
    expected = query_exact_values(
        """SELECT level, entity, count(DISTINCT squad_id) FROM (
               SELECT unnest(['player', 'club', 'all']) AS level,
                      unnest([code, team_id, 0]) AS entity, squad_id
               FROM squad_picks JOIN player_current_status ON code = player_code
               WHERE team_id IS NOT NULL) GROUP BY ALL""",
        large,
    )
    actual = {
        row[:2]: row[2]
        for row in values(queries.approx_manager_reach(spark, large.folder))
    }
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - count) <= max(2, 0.05 * count)
        for key, count in expected.items()
    )


def test_player_percentiles_are_within_error_bounds(spark, large):
    samples = query_exact_values(
        """SELECT event, element_type, measure, list(value) FROM (
               SELECT event, element_type, unnest(['points', 'price', 'selected']) AS measure,
                      unnest([points, price, selected]) AS value
               FROM player_histories JOIN player_current_status ON code = player_code
               WHERE minutes_played > 0) WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL""",
        large,
    )
    actual = values(queries.approx_player_percentiles(spark, large.folder))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(s) for key, s in samples.items()
    }
    for row in actual:
        for estimate, quantile in zip(row[4:], (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(estimate, samples[row[:3]], quantile, 0.005)


def test_rank_cutoffs_are_within_error_bounds(spark, large):
    scores = query_exact_values(
        """SELECT event, list(score) FROM (
               SELECT event, squad_id, coalesce(sum(points), 0)::BIGINT AS score
               FROM (SELECT squad_id, event, slot, arg_max_null(player_code, saved_at) player_code
                     FROM squad_picks GROUP BY ALL)
               LEFT JOIN player_histories USING (player_code, event)
               WHERE player_code IS NOT NULL AND slot BETWEEN 1 AND 11 AND event <= 29
               GROUP BY ALL) GROUP BY ALL""",
        large,
    )
    actual = values(queries.approx_rank_cutoffs(spark, large.folder))
    assert len(actual) == 3 * len(scores)
    for event, top_percent, squad_count, cutoff in actual:
        assert squad_count == len(scores[event,])
        assert_near_quantile(cutoff, scores[event,], 1 - top_percent / 100, 0.001)


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    # Player n is picked about 1 / n as often as the first, so the tail overflows the sketch.
    total = 400_000
    picks_df = spark.range(total, numPartitions=6).select(
        col("id").alias("squad_id"),
        lit(1).alias("event"),
        floor(F.pow(1e6, rand(3))).alias("player_code"),
    )
    counts = dict(values(picks_df.groupBy("player_code").count()))

    heavy_hitters = dict(values(estimate_most_picked(picks_df), "player_code picks"))
    assert {
        code for code, count in counts.items() if count >= 0.005 * total
    } <= heavy_hitters.keys()
    for code, estimate in heavy_hitters.items():
        assert (
            counts[code] >= 0.004 * total
            and abs(estimate - counts[code]) <= 0.0005 * total
        )

    players_df = spark.createDataFrame(
        [(1, 7), (2, 7), (3, None)], "code bigint, team_id bigint"
    )
    club_total = counts[1] + counts[2]
    reach = [
        managers
        for _, _, managers in values(estimate_manager_reach(picks_df, players_df))
    ]
    assert np.allclose(reach, [club_total, club_total, counts[1], counts[2]], rtol=0.03)


def test_most_picked_counts_duplicate_rows_and_skips_null_picks(spark, odd):
    sql = "SELECT event, player_code, count(*) FROM squad_picks WHERE player_code > 0 GROUP BY ALL"
    counts = query_exact_values(sql, odd)
    actual = values(queries.approx_most_picked(spark, odd.folder))
    assert actual
    for event, code, pick_count, total in actual:
        assert pick_count == counts[event, code]
        assert total == sum(
            count for (week, _), count in counts.items() if week == event
        )
