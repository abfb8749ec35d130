"""Tests for loads, refreshes, backfills and publishing using hand-written pulls."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.building import (
    at,
    create_dataframe,
    rows_to_dicts,
    build_response,
    response,
    create_store,
    values,
)
from touchline.feeds.payloads import (
    FEEDS,
    FIXTURE_FEED,
    HISTORY_FEED,
    PLAYER_FEED,
    TEAM_FEED,
)
from touchline.feeds.rows import LEGACY_PLAYER_FEED
from touchline.operators.upsert import upsert
from touchline.plans import load as load_module
from touchline.plans import refresh as refresh_module
from touchline.plans.load import load
from touchline.plans.publish import publish, read_report, count_report_rows
from touchline.plans.refresh import backfill, refresh
from touchline.reports.settings import ReportSettings
from touchline.schemas import FIXTURES, HISTORIES, PLAYERS, STORED_TABLES, TEAMS
from touchline.session import get_shared_folder
from touchline.sources.dataset import Dataset
from touchline.sources.store import Store


def run_load(store: Store, feed, *responses: dict) -> None:
    load(store, feed, create_dataframe(store.spark, feed.responses, responses))


def land_responses(landing: Dataset, feed, *responses: dict) -> None:
    landing.append(
        feed.responses, create_dataframe(landing.spark, feed.responses, responses)
    )


def test_invalid_pull_is_rejected_atomically_without_blocking_others(spark, tmp_path):
    store = create_store(spark, tmp_path, {TEAMS: [{"id": 1, "name": "Kept"}]})
    valid_response = build_response(
        TEAM_FEED, 1, {"id": 2, "name": "St Ebba's"}, pull_id=1
    )
    run_load(
        store,
        TEAM_FEED,
        valid_response,
        valid_response,
        build_response(TEAM_FEED, 2, {"id": 3}, pull_id=2, response_id=20),
        response(None, 2, pull_id=2, response_id=21),
        build_response(TEAM_FEED, 3, {"id": 1}, {"id": 4}, pull_id=3, response_id=30),
        build_response(TEAM_FEED, 3, {"id": 4}, pull_id=3, response_id=31),
        build_response(TEAM_FEED, 4, pull_id=4),
    )
    assert values(store.teams, "id name") == [(1, "Kept"), (2, "St Ebba's")]
    rejected_df = store.rejected_pulls(TEAMS)
    assert values(rejected_df) == [(2, "empty_body", 21), (3, "repeated_key", 31)]
    assert not list(Path(get_shared_folder(spark)).glob("load-*"))


def test_rescheduled_fixture_is_upserted_and_missing_scores_default_to_zero(
    spark, tmp_path
):
    store = create_store(spark, tmp_path, {FIXTURES: []})
    unplayed = {"team_h_score": None, "without": "team_a_score"}
    goalless = {"team_h_score": 0, "team_a_score": 0}
    run_load(
        store,
        FIXTURE_FEED,
        build_response(
            FIXTURE_FEED,
            1,
            {"code": 1, "event": 30, **unplayed},
            {"code": 2, **unplayed},
        ),
        build_response(
            FIXTURE_FEED,
            2,
            {"code": 1, "event": 33, **unplayed},
            {"code": 2, **goalless},
        ),
    )
    assert values(
        store.fixtures, "code event h_score a_score created_at updated_at"
    ) == [
        (1, 33, 0, 0, at(1), at(2)),
        (2, 1, 0, 0, at(1), at(1)),
    ]


@pytest.mark.parametrize(
    ("feed", "transfers"), [(PLAYER_FEED, (200, 7)), (LEGACY_PLAYER_FEED, (7, 200))]
)
def test_players_are_cleaned_and_mapped(spark, tmp_path, feed, transfers):
    existing_player = {"code": 1, "chance_of_playing_next_round": 75}
    store = create_store(spark, tmp_path, {PLAYERS: [existing_player]})
    fields = {
        "first_name": "N’Dü",
        "second_name": "O'Dea",
        "chance_of_playing_next_round": None,
        "points_per_game": "2.3",
        "transfers_out": 200,
        "transfers_in_event": 7,
    }
    run_load(store, feed, build_response(PLAYER_FEED, 1, fields))
    columns = "first_name second_name chance_of_playing_next_round point_per_game"
    assert values(store.players, columns) == [("N’Dü", "O Dea", None, Decimal("2.3"))]
    assert values(store.players, "transfers_out transfers_in_event") == [transfers]


def test_history_load_resolves_foreign_keys_and_rejects_unmatched_ids(spark, tmp_path):
    players = [
        (900, 1, 2, at(-5)),
        (101, 1, 1, at(0)),
        (100, 1, 2, at(0)),
        (102, 2, None, at(0)),
    ]
    tables = {
        TEAMS: rows_to_dicts("id short_name", [(1, "AAA"), (2, None)]),
        FIXTURES: rows_to_dicts(
            "code id event", [(901, 1, 24), (902, 2, None), (903, 3, 26)]
        ),
        PLAYERS: rows_to_dicts("code id team_id updated_at", players),
        HISTORIES: [{"player_code": 101, "fixture_code": 901, "team": "OLD"}],
    }
    store = create_store(spark, tmp_path, tables)
    matches = rows_to_dicts(
        "fixture opponent_team ict_index", [(1, 1, "2.4"), (2, 2, "2.5"), (3, 1, -2.5)]
    )
    run_load(
        store,
        HISTORY_FEED,
        build_response(HISTORY_FEED, 1, *matches),
        build_response(HISTORY_FEED, 2, {}, {"element": 9}, pull_id=1),
        build_response(HISTORY_FEED, 2, {}, {"fixture": 9}, pull_id=2),
        build_response(HISTORY_FEED, 2, {}, {"element": 2}, pull_id=3),
        build_response(HISTORY_FEED, 2, {"opponent_team": 9}, pull_id=4),
    )
    columns = (
        "player_code fixture_code event team opponent_team ict created_at updated_at"
    )
    assert values(store.histories, columns) == [
        (101, 901, 24, "AAA", "AAA", 2, at(0), at(1)),
        (101, 902, None, "AAA", None, 3, at(1), at(1)),
        (101, 903, 26, "AAA", "AAA", -3, at(1), at(1)),
    ]
    assert values(store.rejected_pulls(HISTORIES), "pull_id reason") == [
        (1, "unknown_player"),
        (2, "unknown_fixture"),
        (3, "unknown_club"),
        (4, "unknown_opponent"),
    ]


def test_interrupted_refresh_resumes_with_same_tables_and_summary(small, monkeypatch):
    baseline_store = Store.working_copy(small)
    interrupted_store = Store.working_copy(small)
    expected = values(refresh(small, baseline_store).summary())

    def fail_on_history_load(store, feed, *args):
        if feed is HISTORY_FEED:
            raise InterruptedError
        return load(store, feed, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh_module, "load", fail_on_history_load)
        refresh(small, interrupted_store, "monday")
    assert values(interrupted_store.histories) == values(small.histories)

    assert values(refresh(small, interrupted_store, "monday").summary()) == expected
    for table in STORED_TABLES:
        assert values(interrupted_store.read(table)) == values(
            baseline_store.read(table)
        )
        assert len(list(interrupted_store.table(table).versions())) == 1


def test_refresh_populates_empty_store_in_dependency_order(spark, tmp_path):
    landing = Dataset(spark, f"{tmp_path}/landing")
    store = Store(spark, f"{tmp_path}/store")
    for feed in FEEDS:
        landing.append(
            feed.responses,
            create_dataframe(spark, feed.responses, [build_response(feed, 1, {})]),
        )

    summary_df = refresh(landing, store).summary()
    assert values(summary_df, "rows_before inserted rows_after") == [(0, 1, 1)] * 4
    assert refresh(landing, store).changes().isEmpty()


def test_old_responses_are_not_remapped_after_transfer_or_id_reuse(spark, tmp_path):
    tables = {
        TEAMS: rows_to_dicts("id short_name", [(1, "AAA"), (2, "BBB")]),
        FIXTURES: [{"code": 901, "id": 1}],
        PLAYERS: [{"code": 101, "id": 1, "team_id": 1}],
    }
    landing = Dataset(spark, f"{tmp_path}/landing")
    store = create_store(spark, tmp_path, tables)

    def refresh_histories() -> tuple[list, list]:
        changes_df = refresh(landing, store, feeds=[HISTORY_FEED]).changes()
        return values(changes_df, "action"), values(
            store.histories, "player_code team updated_at"
        )

    land_responses(landing, HISTORY_FEED, build_response(HISTORY_FEED, 1, {}))
    assert refresh_histories() == ([("insert",)], [(101, "AAA", at(1))])

    run_load(
        store, PLAYER_FEED, build_response(PLAYER_FEED, 2, {"code": 101, "team": 2})
    )
    land_responses(landing, HISTORY_FEED, build_response(HISTORY_FEED, 3, {}))
    assert refresh_histories() == ([("update",)], [(101, "BBB", at(3))])

    run_load(store, PLAYER_FEED, build_response(PLAYER_FEED, 4, {"code": 202}))
    assert refresh_histories() == ([], [(101, "BBB", at(3))])


def test_pull_is_validated_as_a_unit_and_retried_until_accepted(spark, tmp_path):
    tables = {TEAMS: [{"id": 1}], PLAYERS: [{"code": 101, "id": 1, "team_id": 1}]}
    store = create_store(
        spark, tmp_path, {**tables, FIXTURES: [{"code": 901, "id": 1}]}
    )
    landing = Dataset(spark, f"{tmp_path}/landing")
    early_response = build_response(HISTORY_FEED, 1, {"fixture": 2}, pull_id=2)
    land_responses(
        landing,
        HISTORY_FEED,
        build_response(HISTORY_FEED, 5, {}, pull_id=1),
        early_response,
    )
    refresh(landing, store, feeds=[HISTORY_FEED])
    assert values(store.rejected_pulls(HISTORIES), "pull_id reason") == [
        (2, "unknown_fixture")
    ]

    land_responses(
        landing, FIXTURE_FEED, build_response(FIXTURE_FEED, 6, {"code": 902, "id": 2})
    )
    land_responses(
        landing,
        HISTORY_FEED,
        build_response(HISTORY_FEED, 6, {"minutes": 90}, pull_id=1),
    )
    refresh(landing, store, feeds=[FIXTURE_FEED, HISTORY_FEED])
    assert values(store.rejected_pulls(HISTORIES), "pull_id reason") == [
        (1, "repeated_key")
    ]
    assert values(store.histories, "fixture_code minutes_played") == [
        (901, 1),
        (902, 1),
    ]


def test_incremental_refresh_timestamps_updates_and_skips_unchanged_rows(medium):
    store = Store.working_copy(medium)
    backfill(medium, store, date(2022, 1, 1), date(2022, 3, 15), feeds=FEEDS)
    before_df = store.histories
    refresh(medium, store)
    updated_df = store.histories.exceptAll(before_df).join(
        before_df, list(HISTORIES.key), "left_semi"
    )
    columns = " ".join([*HISTORIES.key, "updated_at"])
    assert (updates := set(values(updated_df, columns))) and updates.isdisjoint(
        values(before_df, columns)
    )

    noop_run = refresh(medium, store)
    for table in map(store.table, STORED_TABLES):
        assert table.read_versions(table.find(noop_run.run_id)).isEmpty()


def test_missing_folder_raises_file_not_found(spark, small, tmp_path):
    missing_dataset = Dataset(spark, f"{tmp_path}/nowhere")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        refresh(missing_dataset, Store.working_copy(small))
    with pytest.raises(FileNotFoundError, match="nowhere"):
        Store.working_copy(missing_dataset).create_tables()


def test_small_loads_write_deltas_until_compaction(spark, tmp_path):
    store = create_store(
        spark, tmp_path, {TEAMS: [{"id": team_id} for team_id in range(35)]}
    )
    runs = []
    for batch, team_ids in enumerate([(1, 100), (2, 101)], 1):
        landing = Dataset(spark, f"{tmp_path}/landing-{batch}")
        responses_df = create_dataframe(
            spark,
            TEAM_FEED.responses,
            [build_response(TEAM_FEED, batch, *rows_to_dicts("id", zip(team_ids)))],
        )
        landing.append(TEAM_FEED.responses, responses_df)
        runs.append(refresh(landing, store, feeds=[TEAM_FEED]))

    version_kinds = [version.kind for version in store.table(TEAMS).versions()]
    assert version_kinds == ["full", "changes", "full"]
    assert values(runs[0].summary()) == [("teams", 35, 1, 1, 36, 0, at(1))]
    assert values(runs[1].summary()) == [("teams", 36, 1, 1, 37, 0, at(2))]


def test_small_batches_upsert_only_affected_rows_without_rewriting_snapshot(
    spark, tmp_path, monkeypatch
):
    store = create_store(
        spark, tmp_path, {TEAMS: [{"id": team_id} for team_id in range(1000)]}
    )
    target_ids_per_call = []

    def spy_upsert(target_df, *args, **kwargs):
        target_ids_per_call.append(values(target_df, "id"))
        return upsert(target_df, *args, **kwargs)

    monkeypatch.setattr(load_module, "upsert", spy_upsert)
    for team_id in range(20):
        run_load(
            store, TEAM_FEED, build_response(TEAM_FEED, 1, {"id": team_id}, {"id": 999})
        )
    assert [v.number for v in store.table(TEAMS).versions() if v.kind == "full"] == [1]
    assert target_ids_per_call == [[(team_id,), (999,)] for team_id in range(20)]

    run_load(
        store,
        TEAM_FEED,
        build_response(TEAM_FEED, 2, *rows_to_dicts("id", zip(range(100, 500, 2)))),
    )
    assert [version.kind for version in store.table(TEAMS).live_versions()] == ["full"]
    assert len(target_ids_per_call[-1]) == 200
    timestamp_counts_df = store.teams.groupBy("updated_at").count()
    assert values(timestamp_counts_df) == [(at(0), 779), (at(1), 21), (at(2), 200)]


def test_backfill_covers_full_utc_days_and_is_idempotent(spark, tmp_path):
    landing = Dataset(spark, f"{tmp_path}/landing")
    store = Store(spark, f"{tmp_path}/store")
    responses = [
        build_response(FIXTURE_FEED, 23.999, {"code": 1}),
        build_response(FIXTURE_FEED, 24, {"code": 2}, landed_at=at(500)),
        build_response(FIXTURE_FEED, 71.999, {"code": 3}, pull_id=1),
        response("cut off", 72, pull_id=1),
    ]
    landing.append(
        FIXTURE_FEED.responses,
        create_dataframe(spark, FIXTURE_FEED.responses, responses),
    )
    date_range = (date(2022, 3, 15), date(2022, 3, 16))

    changes_df = backfill(landing, store, *date_range).changes()
    assert values(changes_df, "row_key action") == [("2", "insert"), ("3", "insert")]
    assert backfill(landing, store, *date_range).changes().isEmpty()
    with pytest.raises(ValueError, match="after its end"):
        backfill(landing, store, *reversed(date_range))


def test_republishing_overwrites_reports_and_keeps_empty_ones(spark, small, tmp_path):
    first_counts = dict(values(count_report_rows(publish(small, str(tmp_path)))))
    assert len(first_counts) == 6 and min(first_counts.values()) > 0

    second_counts = dict(
        values(
            count_report_rows(
                publish(small, str(tmp_path), ReportSettings(clubs=["NONE"]))
            )
        )
    )
    assert second_counts == {**first_counts, "value_for_money": 0, "form_vs_season": 0}
    assert (
        "last_5_total_points"
        in read_report(spark, str(tmp_path), "form_vs_season").columns
    )
