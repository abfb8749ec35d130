"""Test that a batch upsert is equivalent to applying row versions sequentially."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.building import at, values
from touchline.operators.upsert import CHANGE_TRACKING_COLUMNS, measure_batch, upsert
from touchline.schemas import to_ddl

VERSIONS_SCHEMA = (
    "key int, left int, right int, fetched_at timestamp, response_id bigint"
)
STORED_SCHEMA = f"key int, left int, right int, created_at timestamp, updated_at timestamp, {to_ddl(CHANGE_TRACKING_COLUMNS)}"
COLUMNS_WITH_AUDIT = "key left right created_at updated_at"
SECOND_IN_HOURS = 1 / 3600

cell_values = st.sampled_from([None, 1])
timestamps = st.sampled_from(
    [-1, 0, SECOND_IN_HOURS / 4, SECOND_IN_HOURS / 2, 1, 2]
).map(at)
stored_rows = st.dictionaries(
    st.integers(0, 7), st.tuples(cell_values, cell_values, timestamps), min_size=3
)
version_rows = st.lists(
    st.tuples(st.integers(2, 9), cell_values, cell_values, timestamps), min_size=25
)


def create_stored_df(spark, stored: dict):
    rows = [
        (key, a, b, at(-9), ts, None, None, None) for key, (a, b, ts) in stored.items()
    ]
    return spark.createDataFrame(rows, STORED_SCHEMA).coalesce(1)


def create_versions_df(spark, versions: list):
    rows = [(*version, response_id) for response_id, version in enumerate(versions)]
    return spark.createDataFrame(rows, VERSIONS_SCHEMA).coalesce(2)


def sequential_upsert(stored: dict, versions: list) -> list[tuple]:
    table = {key: (a, b, at(-9), ts) for key, (a, b, ts) in stored.items()}
    for key, a, b, ts in sorted(versions, key=lambda version: version[3]):
        if key in stored and ts <= stored[key][2]:
            continue
        if key not in table:
            table[key] = (a, b, ts, ts)
        elif table[key][:2] != (a, b):
            table[key] = (a, b, table[key][2], ts)
    return [(key, *table[key]) for key in sorted(table)]


@pytest.mark.parametrize("crowded", [False, True])
@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(stored=stored_rows, versions=version_rows)
def test_matches_sequential_upsert_and_is_idempotent(spark, crowded, stored, versions):
    incoming_df = create_versions_df(spark, versions)
    upserted_df = upsert(
        create_stored_df(spark, stored),
        incoming_df.union(incoming_df),
        ["key"],
        crowded,
    )
    assert values(upserted_df, COLUMNS_WITH_AUDIT) == sequential_upsert(
        stored, versions
    )

    replayed_df = upsert(
        upserted_df, incoming_df.withColumn("left", lit(2)), ["key"], crowded
    )
    expected = [(*row, None) for row in sequential_upsert(stored, versions)]
    assert values(replayed_df, f"{COLUMNS_WITH_AUDIT} action") == expected


def test_sets_audit_timestamps_and_actions(spark):
    stored = {key: (75, None, at(0)) for key in range(1, 6)}
    versions = [
        (0, 5, None, at(1)),
        (1, 75, None, at(1)),
        (2, None, None, at(1)),
        (3, 50, None, at(1)),
        (3, 75, None, at(2)),
        (3, 75, None, at(3)),
        (4, 50, None, at(0)),
    ]
    result = upsert(
        create_stored_df(spark, stored), create_versions_df(spark, versions), ["key"]
    )
    assert values(result, "key left created_at updated_at last_seen_at action") == [
        (0, 5, at(1), at(1), at(1), "insert"),
        (1, 75, at(-9), at(0), at(1), None),
        (2, None, at(-9), at(1), at(1), "update"),
        (3, 75, at(-9), at(2), at(3), "update"),
        (4, 75, at(-9), at(0), at(0), None),
        (5, 75, at(-9), at(0), at(0), None),
    ]


def test_late_version_is_ignored_after_newer_noop_update(spark):
    stored_df = create_stored_df(spark, {1: (75, None, at(0))})
    upserted_df = upsert(
        stored_df, create_versions_df(spark, [(1, 75, None, at(2))]), ["key"]
    )
    result = upsert(
        upserted_df, create_versions_df(spark, [(1, 50, None, at(1))]), ["key"]
    )
    assert values(result, "left updated_at last_seen_at") == [(75, at(0), at(2))]


@pytest.mark.parametrize("crowded", [False, True])
def test_newer_version_is_compared_with_stored_row_not_replayed_version(spark, crowded):
    upserted_df = upsert(
        create_stored_df(spark, {}),
        create_versions_df(spark, [(1, 75, None, at(1))]),
        ["key"],
    )
    remapped_df = create_versions_df(
        spark, [(1, 50, None, at(1)), (1, 50, None, at(2))]
    )
    result = upsert(upserted_df, remapped_df, ["key"], crowded)
    assert values(result, "left updated_at action") == [(50, at(2), "update")]


def test_measure_batch_detects_skewed_keys(spark):
    versions = create_versions_df(spark, [(1, 1, 1, at(1))] * 3 + [(2, 1, 1, at(1))])
    assert measure_batch(versions, ["key"], limit=2)[:2] == (4, True)
    assert measure_batch(versions, ["key"], limit=3)[:2] == (4, False)
