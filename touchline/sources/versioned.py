"""Versioned Parquet tables with atomic writes.

Each write goes to a new numbered folder and is committed once Spark writes its `_SUCCESS` marker.
Nothing is overwritten or deleted, so readers see a consistent snapshot during a write and an
interrupted write leaves the table unchanged. A table supports only one writer at a time.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from touchline.operators.joins import split_by_keys
from touchline.operators.ranking import latest_per_key
from touchline.session import COMPRESSION_OPTIONS, create_empty_df
from touchline.sources import files

FULL = "full"
CHANGES = "changes"
FOLDED = "folded"

# A keyed table's change sets are compacted into one once this many have accumulated.
MAX_CHANGE_SETS = 8

# A keyed table is rewritten only once its change rows exceed this fraction of its base rows.
REWRITE_THRESHOLD = 0.1

_VERSION_FOLDER_PATTERN = re.compile(rf"(\d+)-({FULL}|{CHANGES}|{FOLDED})(?:-(.+))?")


class Version(NamedTuple):
    """Metadata for one write. The label lets a restarted job detect an already committed write."""

    number: int
    kind: str
    label: str | None
    path: str


class VersionedTable:
    """A table stored as its latest full snapshot plus subsequent change sets."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | None = None,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = list(key)

    def versions(self, as_of: Version | None = None) -> Iterator[Version]:
        """Return the committed versions up to and including `as_of`, newest first."""
        candidates = (
            v for v in self._attempts() if as_of is None or v.number <= as_of.number
        )
        return filter(self._is_finished, candidates)

    def live_versions(self, as_of: Version | None = None) -> list[Version]:
        """Return the versions needed to reconstruct the table, newest first."""
        live = []
        for version in self.versions(as_of):
            if version.kind == FULL or not live or live[-1].kind != FOLDED:
                live.append(version)
            if version.kind == FULL:
                break
        return live

    def superseded(self, keep: int) -> list[Version]:
        """Return older versions, committed or not, that the last `keep` table states don't need."""
        retained = list(islice(self.versions(), max(keep, 1)))
        if not retained:
            return []
        required = self.live_versions(as_of=retained[-1])
        return [
            v
            for v in self._attempts()
            if v.number < retained[-1].number and v not in required
        ]

    def exists(self) -> bool:
        return next(self.versions(), None) is not None

    def find(self, label: str) -> Version | None:
        """Return the latest committed version with this label, if any."""
        labelled = (version for version in self._attempts() if version.label == label)
        return next(filter(self._is_finished, labelled), None)

    def read(self, as_of: Version | None = None) -> DataFrame:
        """Read the table, optionally as of a version. An unwritten table with a schema is empty."""
        live = self.live_versions(as_of)
        if not live:
            if self.schema is None:
                raise FileNotFoundError(f"Nothing has been written to {self.folder}.")
            return create_empty_df(self.spark, self.schema)
        if len(live) == 1 or not self.key:
            return self.read_versions(*live)

        *change_sets, base = live
        changed_keys = self.read_versions(*change_sets).select(*self.key)
        _, unchanged = split_by_keys(
            self.read_versions(base), changed_keys, changed_keys.count()
        )
        return self._latest_of(change_sets).unionByName(unchanged)

    def room_for_changes(self) -> float:
        """Return how many more change rows fit the rewrite threshold; below 0, a rewrite is due."""
        live = self.live_versions()
        if not live or live[-1].kind != FULL:
            return -1
        change_count = self.read_versions(*live[:-1]).count() if len(live) > 1 else 0
        return REWRITE_THRESHOLD * self.read_versions(live[-1]).count() - change_count

    def read_versions(self, *versions: Version) -> DataFrame:
        """Read the rows of the given versions without deduplicating them."""
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(*[version.path for version in versions])

    def written_schema(self) -> StructType:
        """Return the latest version's schema. Key columns have the metadata `{"key": True}`."""
        return self.spark.read.parquet(next(self.versions()).path).schema

    def replace(
        self, rows: DataFrame, label: str | None = None, kept: DataFrame | None = None
    ) -> Version:
        """Write a full snapshot of `rows` plus any `kept` rows, which are not re-sorted."""
        return self._write(rows, FULL, label, kept=kept)

    def add(
        self,
        rows: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> Version:
        """Append `rows` as an incremental change set. In a keyed table this is an upsert."""
        version = self._write(rows, CHANGES, label, partition_by)
        if self.key and len(live := self.live_versions()) > MAX_CHANGE_SETS:
            if self.room_for_changes() < 0:
                self.replace(self.read())
            else:
                self._write(self._latest_of(live[:-1]), FOLDED, None)
        return version

    def _latest_of(self, change_sets: Sequence[Version]) -> DataFrame:
        dfs = [
            self.read_versions(v).withColumn("_version", lit(v.number))
            for v in change_sets
        ]
        all_changes = reduce(DataFrame.unionByName, dfs)
        return latest_per_key(all_changes, self.key, ["_version"]).drop("_version")

    def _is_finished(self, version: Version) -> bool:
        return files.exists(self.spark, f"{version.path}/_SUCCESS")

    def _attempts(self) -> list[Version]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch, files.children(self.spark, self.folder)
        )
        versions = [
            Version(int(m[1]), m[2], m[3], f"{self.folder}/{m[0]}")
            for m in matches
            if m
        ]
        return sorted(versions, key=lambda version: version.number, reverse=True)

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        label: str | None,
        partition_by: Sequence[str] = (),
        kept: DataFrame | None = None,
    ) -> Version:
        number = max((version.number for version in self._attempts()), default=0) + 1
        suffix = "" if label is None else f"-{files.validate_folder_name(label)}"
        path = f"{self.folder}/{number:06d}-{kind}{suffix}"
        # Sort by key so that selective reads can skip most pages using Parquet statistics.
        rows = rows.sortWithinPartitions(*self.key) if self.key else rows
        rows = rows if kept is None else rows.unionByName(kept)
        for key_col in self.key:
            rows = rows.withMetadata(key_col, {"key": True})
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer = writer.options(**COMPRESSION_OPTIONS)
        writer.parquet(path, mode="errorifexists", partitionBy=list(partition_by))
        return Version(number, kind, label, path)
