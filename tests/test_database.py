"""Test the JDBC import against an in-memory Derby database in the Spark JVM."""

import pytest

from tests.building import at, values
from touchline.cli import main
from touchline.schemas import HISTORIES, STORED_TABLES, TEAMS
from touchline.sources.store import Store


@pytest.fixture(scope="module")
def url(spark, odd) -> str:
    jdbc_url = "jdbc:derby:memory:league;create=true"
    for table in STORED_TABLES:
        odd.read(table).select(*map(str.upper, table.columns)).write.jdbc(
            jdbc_url, table.name
        )
    return jdbc_url


def test_cli_imports_selected_columns(spark, url, tmp_path):
    main(
        [
            "import-database",
            url,
            "--store",
            str(tmp_path),
            "--columns",
            '{"teams": ["name"]}',
        ]
    )
    written_schema = Store(spark, str(tmp_path)).table(TEAMS).written_schema()
    assert written_schema.names == ["id", "name", "created_at", "updated_at"]
