"""Spark sessions, shared scratch space and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings improve performance and clean up scratch space; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load overflows the default codegen cache, so a stream would keep recompiling its classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Parquet options for large writes. Records compress to about half size, JSON bodies much further.
COMPRESSION_OPTIONS = {"compression": "zstd"}

# For staged data that will be shuffled. A task sorts all its input, and a compressed split can hold
# many millions of rows. It reads at most 32 files by default, so small files bound its row count.
SMALL_FILE_OPTIONS = {**COMPRESSION_OPTIONS, "maxRecordsPerFile": 50_000}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("touchline")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="touchline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def staged(frame: DataFrame, purpose: str = "staged", **options: object) -> DataFrame:
    """Write `frame` as Parquet to the shared folder and read it back.

    Unlike a checkpoint, this gives the optimizer size statistics, supports counts from file
    footers, and allows column and row group pruning. `options` are passed to the Parquet writer.
    """
    return _written(frame, scratch_folder(frame.sparkSession, purpose), options)


def staged_records(frame: DataFrame) -> DataFrame:
    """Stage a large, wide DataFrame in small files to bound the rows read per task."""
    return staged(frame, "records", **SMALL_FILE_OPTIONS)


@contextmanager
def staging(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `staged_records` that writes to a new folder, deleted on exit."""
    folder = scratch_folder(spark, purpose)
    try:
        yield lambda frame: _written(
            frame, f"{folder}/{uuid.uuid4().hex}", SMALL_FILE_OPTIONS
        )
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _written(frame: DataFrame, folder: str, options: Mapping[str, object]) -> DataFrame:
    frame.write.options(**options).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.createDataFrame([], schema).where(lit(False))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently to improve cluster utilisation."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
