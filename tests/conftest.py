import os
from collections.abc import Iterator
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_league import EdgeCaseLeague
from touchline.session import build_session
from touchline.sources.dataset import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Start outside the repository so that workers cannot import this package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of test datasets.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="session")
def medium(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def large(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> Dataset:
    data_dir = tmp_path_factory.mktemp("odd-league")
    EdgeCaseLeague(seed=1).write(data_dir)
    return Dataset(spark, str(data_dir))
