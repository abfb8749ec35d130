"""A folder of tables, each a Parquet file or folder named `<table>.parquet`."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from touchline.operators.partitioning import ensure_min_partitions
from touchline.schemas import (
    FIXTURES,
    HISTORIES,
    PLAYERS,
    RESPONSE_TABLES,
    SQUAD_PICKS,
    TEAMS,
    Table,
)
from touchline.session import COMPRESSION_OPTIONS
from touchline.sources import files
from touchline.sources.versioned import VersionedTable

# Spark decodes up to 4,096 rows of a row group at once, which for snapshots would be a gigabyte.
RESPONSES_PER_ROW_GROUP = 512
RESPONSE_WRITE_OPTIONS = {
    **COMPRESSION_OPTIONS,
    "parquet.block.row.count.limit": RESPONSES_PER_ROW_GROUP,
}


class TableSource(ABC):
    """Base class for reading the four stored tables from a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read a table's current rows with exactly its declared columns."""

    def versioned(self, table: Table) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{table.name}", table.schema, table.key
        )

    @property
    def teams(self) -> DataFrame:
        return self.read(TEAMS)

    @property
    def fixtures(self) -> DataFrame:
        return self.read(FIXTURES)

    @property
    def players(self) -> DataFrame:
        return self.read(PLAYERS)

    @property
    def histories(self) -> DataFrame:
        return self.read(HISTORIES)


class Dataset(TableSource):
    """An export or landing area whose tables are read with their declared schemas.

    If the folder also contains a store, its tables are included in the dataset.
    """

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        """Check whether the table exists. Raise if the dataset folder is missing (likely a typo)."""
        if not files.exists(self.spark, self.folder):
            raise FileNotFoundError(f"There is no folder {self.folder}.")
        return (
            files.exists(self.spark, self.path(table)) or self.versioned(table).exists()
        )

    def read(self, table: Table) -> DataFrame:
        versioned = self.versioned(table)
        return (
            versioned.read()
            if versioned.exists()
            else self._open(self.spark.read, table)
        )

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's files as a stream, oldest first."""
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return self._open(self.spark.readStream.options(**options), table)

    def append(self, table: Table, df: DataFrame, subfolder: str = "") -> None:
        """Append rows to a table, casting them to its declared schema."""
        cast_exprs = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        ]
        writer = df.selectExpr(*cast_exprs).write
        if table in RESPONSE_TABLES:
            writer = writer.options(**RESPONSE_WRITE_OPTIONS)
        writer.parquet(f"{self.path(table)}/{subfolder}", mode="append")

    def responses(self, table: Table) -> DataFrame:
        """Read raw responses with enough partitions to parse them on all cores."""
        return ensure_min_partitions(self.read(table))

    @property
    def picks(self) -> DataFrame:
        return self.read(SQUAD_PICKS)

    def _open(
        self, reader: DataFrameReader | DataStreamReader, table: Table
    ) -> DataFrame:
        # Responses land in one subfolder per fetch run; other tables may be partitioned by column.
        reader = reader.schema(table.schema).option(
            "recursiveFileLookup", table in RESPONSE_TABLES
        )
        return reader.parquet(self.path(table)).selectExpr(*table.columns)
