"""Builders for small test tables and feed responses. Clubs, players and payloads are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchline.feeds.payloads import Feed
from touchline.schemas import AUDIT_COLUMNS, DECIMAL, SQUAD_PICKS, Table
from touchline.sources.store import Store

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    DECIMAL: pa.decimal128(12, 4),
}
_VALID_VALUES = {
    "bigint": 1,
    "int": 1,
    "string": "text",
    "boolean": True,
    DECIMAL: "1.5",
}
_ids = count(1000)


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after the stored tables were last loaded."""
    return datetime(2022, 3, 14, tzinfo=UTC) + timedelta(hours=hours)


def build_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. Missing columns default to null, or `at(0)` for audit timestamps."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    audit_defaults = dict.fromkeys(AUDIT_COLUMNS, at(0))
    return pa.Table.from_pylist([{**audit_defaults, **row} for row in rows], schema)


def create_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping] = ()
) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(table, rows))


def rows_to_dicts(columns: str, rows: Iterable[Sequence]) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated names in `columns`."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def values(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the selected columns as sorted tuples, nulls last, with timestamps in UTC."""
    table = df.select(*columns.split()).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def record(feed: Feed, without: str | None = None, **fields) -> dict:
    """Build a feed record from valid defaults, overriding `fields` and omitting `without`."""
    full_record = {
        **{name: _VALID_VALUES[dtype] for name, dtype in feed.fields.items()},
        **fields,
    }
    return {name: value for name, value in full_record.items() if name != without}


def body(feed: Feed, records: Sequence) -> str:
    return json.dumps(records if feed.top_level else {feed.name: records})


def response(text: str | None, hour: float = 1, **columns) -> dict:
    """Build a landed response row with a unique `pull_id` unless one is provided."""
    response_id = next(_ids)
    return {
        "response_id": response_id,
        "pull_id": response_id,
        "league_id": 1,
        "endpoint": "made-up/",
        "gameweek": 1,
        "player_id": 1,
        "http_status": 200,
        "body": text,
        "fetched_at": at(hour),
        "landed_at": at(hour),
        **columns,
    }


def build_response(feed: Feed, hour: float, *changes: Mapping, **columns) -> dict:
    """Build a response with one record per mapping in `changes`, applied over valid defaults."""
    return response(
        body(feed, [record(feed, **fields) for fields in changes]), hour, **columns
    )


def squads(
    spark: SparkSession, members: Mapping[int, Sequence], event: int = 30
) -> DataFrame:
    """Build squad picks, assigning each squad's player codes to consecutive slots from 1."""
    rows = [
        (squad_id, event, slot, code, at(0))
        for squad_id, player_codes in members.items()
        for slot, code in enumerate(player_codes, 1)
    ]
    return create_dataframe(
        spark, SQUAD_PICKS, rows_to_dicts(" ".join(SQUAD_PICKS.columns), rows)
    )


def create_store(
    spark: SparkSession, base_dir, tables: Mapping[Table, Iterable[Mapping]]
) -> Store:
    """Create a store containing only the given tables."""
    store = Store(spark, f"{base_dir}/store")
    for table, rows in tables.items():
        store.table(table).replace(create_dataframe(spark, table, rows).coalesce(1))
    return store


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
