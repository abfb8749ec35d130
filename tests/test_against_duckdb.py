"""Check that every query with reference SQL returns the same rows in Spark and DuckDB."""

import pytest

from tests.comparing import assert_same_rows, run_in_duckdb
from touchline.catalog import named_queries
from touchline.crosscheck import duckdb_sql
from touchline.sources.dataset import Dataset

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if duckdb_sql(query)
}
LOADS_AND_REPORTS = [
    name
    for name, query in QUERIES_WITH_SQL.items()
    if name.startswith("load_") or query.__module__ == "touchline.reports.queries"
]


def assert_matches_sql(name: str, dataset: Dataset) -> None:
    expected = run_in_duckdb(duckdb_sql(QUERIES_WITH_SQL[name]), dataset.folder)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES_WITH_SQL[name](dataset.spark, dataset.folder), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_duckdb_on_edge_cases(odd, name):
    assert_matches_sql(name, odd)


@pytest.mark.parametrize("name", LOADS_AND_REPORTS)
def test_matches_duckdb_on_full_season(medium, name):
    assert_matches_sql(name, medium)
