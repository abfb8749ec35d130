"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from touchline.schemas import RESPONSE_TABLES, SQUAD_PICKS, STORED_TABLES


def run_in_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in (*STORED_TABLES, *RESPONSE_TABLES, SQUAD_PICKS):
            path = Path(data_dir) / f"{table.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols + float_cols:
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        for row_idx, (got, want) in enumerate(pairs):
            matches = got == want or (
                name in float_cols and got == pytest.approx(want, 1e-9, 1e-9)
            )
            assert (
                matches
            ), f"{name}: expected {want!r} in {actual.slice(row_idx, 1).to_pylist()}"
