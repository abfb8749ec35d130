"""Read and write responses as JSON Lines, for exchange with fetchers that cannot write Parquet."""

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import Table

# Spark's default format truncates to milliseconds, which would reorder responses fetched together.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Gzip files are not splittable, so keep them small.
RESPONSES_PER_FILE = 1_000


def write_json_responses(responses: DataFrame, folder: str) -> None:
    """Append responses to `folder` as gzipped JSON Lines, with each body stored as a string."""
    writer = responses.write.option("maxRecordsPerFile", RESPONSES_PER_FILE)
    writer.json(
        folder, mode="append", compression="gzip", timestampFormat=_TIMESTAMP_FORMAT
    )


def read_json_responses(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read plain or gzipped JSON Lines with a response table's schema; fail on malformed lines."""
    return spark.read.json(folder, schema=table.schema, mode="FAILFAST")
