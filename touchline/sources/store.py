"""Storage for the four main tables and their load audit logs."""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, count, inline, lit

from touchline.operators.upsert import CHANGE_TRACKING_COLUMNS
from touchline.schemas import STORED_TABLES, Table
from touchline.session import create_empty_df, run_concurrently, scratch_folder
from touchline.sources.dataset import Dataset, TableSource
from touchline.sources.versioned import VersionedTable

REJECTION_SCHEMA = "pull_id bigint, reason string, response_id bigint"
APPLIED_SCHEMA = "pull_id bigint, response_id bigint, fetched_at timestamp"
_DESCRIPTION_SCHEMA = (
    "table_name string, column_name string, position int, data_type string, is_key boolean,"
    " row_count bigint"
)


class Store(TableSource):
    """The stored tables under `folder`.

    A table that has not been written yet falls back to its rows in `seed`, if present. The seed
    is read-only, so a job can be tested against existing tables without copying them first.
    """

    def __init__(self, spark: SparkSession, folder: str, seed: Dataset | None = None):
        super().__init__(spark, folder)
        self.seed = seed

    @classmethod
    def working_copy(cls, dataset: Dataset) -> "Store":
        """Create a store in the shared folder, seeded with the tables in `dataset`."""
        return cls(dataset.spark, scratch_folder(dataset.spark, "store"), seed=dataset)

    def table(self, table: Table) -> VersionedTable:
        """Return the versioned table, including the change-tracking columns used by upserts."""
        return self.versioned(_with_tracking_columns(table))

    def rejected_pulls(self, table: Table) -> DataFrame:
        """Return a table's currently rejected pulls, each with a reason and offending response."""
        return self.rejection_log(table).read().where(col("reason").isNotNull())

    def rejection_log(self, table: Table) -> VersionedTable:
        """Return the rejection log. A null reason clears a rejection once the pull is accepted."""
        folder = f"{self.folder}/rejected_pulls/{table.name}"
        return VersionedTable(self.spark, folder, REJECTION_SCHEMA, ["pull_id"])

    def applied_responses(self, table: Table) -> VersionedTable:
        """Return the log of responses applied to a table, which later loads must not reapply."""
        folder = f"{self.folder}/applied_responses/{table.name}"
        return VersionedTable(
            self.spark, folder, APPLIED_SCHEMA, ["fetched_at", "response_id"]
        )

    def create_tables(self, copy_from: Dataset | None = None) -> None:
        """Create each table that is neither stored nor seeded, either empty or from `copy_from`.

        This is idempotent: existing tables are left unchanged.
        """

        def create_table(table: Table) -> None:
            df = (
                copy_from.read(table)
                if copy_from
                else create_empty_df(self.spark, table.schema)
            )
            self.table(table).replace(df)

        missing = [
            t for t in STORED_TABLES if not (self.table(t).exists() or self._seeds(t))
        ]
        run_concurrently(self.spark, create_table, missing)

    def read(self, table: Table) -> DataFrame:
        return self.read_with_marks(table).select(*table.columns)

    def read_with_marks(self, table: Table) -> DataFrame:
        """Read a table with its change-tracking columns, which are null if never written."""
        versioned = self.table(table)
        if versioned.exists():
            return versioned.read()
        if not self._seeds(table):
            raise FileNotFoundError(
                f"Table {table.name} has not been created in {self.folder}."
            )
        return self.seed.read(_with_tracking_columns(table))

    def describe(self) -> DataFrame:
        """Return each written table's columns, as declared in its files, and its row count."""
        existing_tables = [
            table for table in STORED_TABLES if self.table(table).exists()
        ]
        descriptions = run_concurrently(self.spark, self._describe, existing_tables)
        return reduce(
            DataFrame.unionByName,
            descriptions,
            create_empty_df(self.spark, _DESCRIPTION_SCHEMA),
        )

    def _describe(self, table: Table) -> DataFrame:
        versioned = self.table(table)
        columns = [
            (
                field.name,
                position,
                field.dataType.simpleString(),
                "key" in field.metadata,
            )
            for position, field in enumerate(versioned.written_schema(), 1)
            if field.name not in CHANGE_TRACKING_COLUMNS
        ]
        column_metadata = inline(
            arrays_zip(*[lit(list(values)) for values in zip(*columns)])
        )
        row_count_df = versioned.read().agg(count("*").alias("row_count"))
        return row_count_df.select(
            lit(table.name).alias("table_name"),
            column_metadata.alias("column_name", "position", "data_type", "is_key"),
            "row_count",
        )

    def _seeds(self, table: Table) -> bool:
        return self.seed is not None and self.seed.has(table)


def run_sql(
    tables: TableSource, query: str, parameters: Mapping | None = None
) -> DataFrame:
    """Register the four tables as temp views and run `query`, binding `:name` parameters."""
    for table in STORED_TABLES:
        tables.read(table).createOrReplaceTempView(table.name)
    return tables.spark.sql(query, args=dict(parameters or {}))


def _with_tracking_columns(table: Table) -> Table:
    return replace(table, columns={**table.columns, **CHANGE_TRACKING_COLUMNS})
