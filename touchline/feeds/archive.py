"""Archive of all history record versions, stored as typed rows partitioned by fetch date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.feeds.parsing import extract_valid_records
from touchline.feeds.payloads import HISTORY_FEED
from touchline.functions.calendar import utc_day
from touchline.functions.numbers import round_to_int
from touchline.schemas import to_ddl
from touchline.session import create_empty_df
from touchline.sources import files
from touchline.sources.versioned import VersionedTable

ARCHIVE_COLUMNS = {
    "response_id": "bigint",
    "fetched_at": "timestamp",
    "position": "int",
    **HISTORY_FEED.fields,
    "ict": "int",
    "fetch_date": "string",
}


class HistoryArchive:
    """History records partitioned by `fetch_date`. Source ids are stored unresolved."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._writes = VersionedTable(spark, folder, to_ddl(ARCHIVE_COLUMNS))

    def write(self, responses: DataFrame) -> None:
        """Archive valid responses, overwriting only the date partitions they cover."""
        records = extract_valid_records(
            responses, HISTORY_FEED, list(HISTORY_FEED.fields)
        ).withColumns(
            {
                "ict": round_to_int(col("ict_index")),
                "fetch_date": utc_day(col("fetched_at")).cast("string"),
            }
        )
        self._writes.add(records.select(*ARCHIVE_COLUMNS), partition_by=["fetch_date"])

    def read(self) -> DataFrame:
        """Read the latest version of each partition. Supports partition pruning on `fetch_date`."""
        archive = create_empty_df(self.spark, self._writes.schema)
        seen_dates = set()
        for version in self._writes.versions():
            names = files.children(self.spark, version.path)
            dates = {
                name.partition("=")[2]
                for name in names
                if name.startswith("fetch_date=")
            }
            if unseen_dates := dates - seen_dates:
                df = self._writes.read_versions(version)
                archive = archive.unionByName(
                    df.where(col("fetch_date").isin(*unseen_dates))
                )
                seen_dates |= unseen_dates
        return archive
