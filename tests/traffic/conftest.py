from collections.abc import Iterator

import pytest

from tests.building import settings
from tests.traffic.measuring import write_league
from touchline.operators import joins, partitioning
from touchline.session import SMALL_FILE_OPTIONS
from touchline.sources.dataset import Dataset


@pytest.fixture(scope="session")
def league(spark, tmp_path_factory) -> Dataset:
    return write_league(spark, tmp_path_factory.mktemp("league"))


@pytest.fixture
def large_batches(monkeypatch) -> None:
    """Lower the broadcast and per-task row limits so that 100 rows exceed both."""
    monkeypatch.setattr(joins.may_broadcast, "__defaults__", (50,))
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 50)


@pytest.fixture
def small_tasks(monkeypatch) -> int:
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 1000)
    return partitioning.ROWS_PER_TASK


@pytest.fixture
def short_splits(spark, monkeypatch) -> Iterator[int]:
    """Limit small files to 20 rows and input splits to two files; yield the max rows per split."""
    monkeypatch.setitem(SMALL_FILE_OPTIONS, "maxRecordsPerFile", 20)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8m"}):
        yield 40
