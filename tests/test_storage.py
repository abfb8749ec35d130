"""Tests for versioned tables, the store, the archive and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests.building import (
    at,
    create_dataframe,
    rows_to_dicts,
    build_response,
    create_store,
    values,
)
from touchline.feeds.archive import HistoryArchive
from touchline.feeds.payloads import HISTORY_FEED
from touchline.schemas import (
    HISTORY_RESPONSES,
    PLAYERS,
    SQUAD_PICKS,
    STORED_TABLES,
    TEAMS,
)
from touchline.session import scratch_folder, get_shared_folder
from touchline.sources import versioned
from touchline.sources.dataset import Dataset
from touchline.sources.json_files import read_json_responses, write_json_responses
from touchline.sources.store import Store, run_sql
from touchline.sources.versioned import VersionedTable

KEY_VALUE_SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, KEY_VALUE_SCHEMA).coalesce(1)


def test_add_upserts_by_key_with_snapshot_isolation(spark, table):
    assert values(table.read()) == []
    table.replace(create_key_value_df(spark, (1, "a"), (2, "a")))
    snapshot_df = table.read()
    table.add(create_key_value_df(spark, (2, "b"), (3, "b")))
    table.add(create_key_value_df(spark, (3, None)))
    assert values(table.read()) == [(1, "a"), (2, "b"), (3, None)]
    assert values(snapshot_df) == [(1, "a"), (2, "a")]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(create_key_value_df(spark, (1, "a")))
    failing_df = create_key_value_df(spark, (1, "b")).withColumn(
        "value", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, "retry-me")
    assert values(table.read()) == [(1, "a")]
    assert table.find("retry-me") is None

    table.replace(create_key_value_df(spark, (1, "b")), "retry-me")
    assert values(table.read_versions(table.find("retry-me"))) == [(1, "b")]


def test_versions_without_success_marker_are_ignored(spark, table):
    table.replace(create_key_value_df(spark, (1, "a")))
    Path(table.replace(create_key_value_df(spark, (1, "b"))).path, "_SUCCESS").unlink()
    assert values(table.read()) == [(1, "a")]


def test_change_sets_over_limit_are_compacted_into_full_version(
    spark, table, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 2)
    for i in range(3):
        table.add(create_key_value_df(spark, (i, "new"), (9, str(i))), f"batch-{i}")
    assert [version.kind for version in table.live_versions()] == ["full"]
    assert values(table.read()) == [(0, "new"), (1, "new"), (2, "new"), (9, "2")]
    assert table.find("batch-2") is not None


def test_small_change_sets_are_compacted_without_full_rewrite(
    spark, table, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 2)
    table.replace(create_key_value_df(spark, *[(key, "old") for key in range(100)]))
    for i in range(3):
        table.add(create_key_value_df(spark, (i, "new"), (9, str(i))))
    assert [version.kind for version in table.live_versions()] == ["folded", "full"]
    assert [version.number for version in table.superseded(keep=1)] == [5, 4, 3, 2]
    changed_df = table.read().where("value != 'old'")
    assert values(changed_df) == [(0, "new"), (1, "new"), (2, "new"), (9, "2")]


def test_superseded_excludes_versions_needed_by_retained_snapshots(spark, table):
    assert table.superseded(keep=1) == []
    for write in (table.replace, table.replace, table.add, table.replace, table.add):
        write(create_key_value_df(spark, (1, "a")))
    numbers = [
        [version.number for version in table.superseded(keep)] for keep in (0, 2, 3, 9)
    ]
    assert numbers == [[3, 2, 1], [3, 2, 1], [1], []]


def test_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="must start with"):
        table.replace(create_key_value_df(spark, (1, "a")), "../elsewhere")


def test_create_tables_is_idempotent_and_creates_empty_typed_tables(spark, tmp_path):
    store = create_store(spark, tmp_path, {TEAMS: [{"id": 1}]})
    with pytest.raises(FileNotFoundError, match="has not been created"):
        store.read(PLAYERS)
    store.create_tables()
    store.create_tables()
    for table_def in STORED_TABLES:
        assert store.read(table_def).dtypes == list(table_def.columns.items())
        assert store.read(table_def).count() == (table_def is TEAMS)
        assert len(list(store.table(table_def).versions())) == 1


def test_dataset_reads_partitioned_table(spark, small, tmp_path):
    partitioned = Dataset(spark, str(tmp_path))
    small.picks.write.parquet(partitioned.path(SQUAD_PICKS), partitionBy="event")
    assert values(partitioned.picks) == values(small.picks)


def test_responses_are_written_in_small_row_groups(spark, tmp_path):
    responses = create_dataframe(
        spark, HISTORY_RESPONSES, [build_response(HISTORY_FEED, 1)] * 1100
    )
    Dataset(spark, str(tmp_path)).append(HISTORY_RESPONSES, responses.coalesce(1))
    assert pq.read_metadata(next(tmp_path.glob("*/*.parquet"))).num_row_groups == 3


def test_sql_parameters_prevent_injection(spark, tmp_path):
    clubs = rows_to_dicts("id name", [(1, "St Ebba's"), (2, "Other")])
    store: Store = create_store(spark, tmp_path, {TEAMS: clubs})
    store.create_tables()
    query = "SELECT ID FROM TEAMS WHERE Name = :name"
    assert values(run_sql(store, query, {"name": "St Ebba's"})) == [(1,)]
    assert values(run_sql(store, query, {"name": "x' OR '1' = '1"})) == []


def test_json_round_trip_preserves_bodies_and_microseconds(spark, tmp_path):
    row = build_response(HISTORY_FEED, 1.000000001, {"note": 'é "quoted"\n'})
    responses = create_dataframe(spark, HISTORY_RESPONSES, [row, {**row, "body": None}])
    write_json_responses(responses, str(tmp_path))
    assert values(
        read_json_responses(spark, str(tmp_path), HISTORY_RESPONSES)
    ) == values(responses)


def test_archive_overwrites_only_affected_date_partition(spark, tmp_path):
    def write_archive(*hours_and_minutes):
        rows = [
            build_response(HISTORY_FEED, hour, {"minutes": m})
            for hour, m in hours_and_minutes
        ]
        archive.write(create_dataframe(spark, HISTORY_RESPONSES, rows))

    archive = HistoryArchive(spark, str(tmp_path))
    write_archive((23, 10), (24, 20), (25, 30))
    write_archive((26, 40))
    assert values(archive.read(), "fetch_date fetched_at minutes") == [
        ("2022-03-14", at(23), 10),
        ("2022-03-15", at(26), 40),
    ]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
