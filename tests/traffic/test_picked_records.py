"""Test that a load filters records without a shuffle; they are shuffled only once, in the merge."""

from tests.building import (
    at,
    create_dataframe,
    build_response,
    response,
    create_store,
    values,
)
from tests.traffic.measuring import noise, traffic
from touchline.feeds.payloads import PLAYER_FEED
from touchline.plans.load import load
from touchline.schemas import PLAYERS, SNAPSHOT_RESPONSES

ROSTER = [{"code": code} for code in range(1000)]


def test_rejected_pull_records_are_filtered_without_shuffle(spark, tmp_path):
    store = create_store(spark, tmp_path, {PLAYERS: []})
    rejected = [
        build_response(PLAYER_FEED, 1, *ROSTER, pull_id=1),
        response(None, pull_id=1),
    ]
    responses = create_dataframe(
        spark,
        SNAPSHOT_RESPONSES,
        [*rejected, build_response(PLAYER_FEED, 2, {"code": 7})],
    )
    with traffic(spark) as metrics:
        load(store, PLAYER_FEED, responses)
    assert values(store.players, "code updated_at") == [(7, at(2))]
    assert metrics.shuffled_rows < len(ROSTER)


def test_replay_filters_applied_records_without_shuffle(spark, tmp_path):
    store = create_store(spark, tmp_path, {PLAYERS: []})
    applied = build_response(PLAYER_FEED, 1, *ROSTER, pull_id=1)
    late = build_response(PLAYER_FEED, 2, pull_id=1)
    load(store, PLAYER_FEED, create_dataframe(spark, SNAPSHOT_RESPONSES, [applied]))
    with traffic(spark) as metrics:
        load(
            store,
            PLAYER_FEED,
            create_dataframe(spark, SNAPSHOT_RESPONSES, [applied, late]),
        )
    assert values(store.players.groupBy("updated_at").count()) == [(at(1), len(ROSTER))]
    assert metrics.shuffled_rows < len(ROSTER)


def test_incremental_load_does_not_shuffle_response_bodies(spark, tmp_path):
    store = create_store(spark, tmp_path, {PLAYERS: []})
    first, *later = [
        build_response(PLAYER_FEED, n, {"code": n, "news": noise(n, 50_000)})
        for n in range(21)
    ]
    load(store, PLAYER_FEED, create_dataframe(spark, SNAPSHOT_RESPONSES, [first]))
    with traffic(spark) as metrics:
        load(store, PLAYER_FEED, create_dataframe(spark, SNAPSHOT_RESPONSES, later))
    assert values(store.players, "code updated_at") == [(n, at(n)) for n in range(21)]
    assert metrics.shuffled_bytes < 50_000
