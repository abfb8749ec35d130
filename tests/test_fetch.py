"""Test fetching into the landing zone using local files and stub responses; no port is opened."""

import io
import json
import urllib.error
import urllib.request
from email.message import Message

import pytest

from tests.building import body, create_dataframe, record, response, values
from touchline.feeds.payloads import FIXTURE_FEED, HISTORY_FEED, PLAYER_FEED, TEAM_FEED
from touchline.plans.refresh import refresh
from touchline.schemas import HISTORY_RESPONSES, PLAYERS
from touchline.sources.dataset import Dataset
from touchline.sources.fetch import Fetcher, summarise_responses
from touchline.sources.store import Store
from touchline.sources.transport import HttpTransport, RecordedTransport, http_get


@pytest.fixture
def landing(spark, tmp_path) -> Dataset:
    return Dataset(spark, f"{tmp_path}/landing")


def leagues(spark, *league_ids):
    return spark.createDataFrame(
        [(league_id,) for league_id in league_ids], "league_id bigint"
    )


def test_ingests_feed_payloads_into_stored_tables(spark, landing, tmp_path):
    with_history = record(PLAYER_FEED, code=7)
    without_history = record(PLAYER_FEED, code=8, id=2)
    snapshot = {
        "teams": [record(TEAM_FEED, name="Åby")],
        "elements": [with_history, without_history],
    }
    payloads = {
        "snapshot": json.dumps(snapshot, ensure_ascii=False),
        "week-1": body(FIXTURE_FEED, [record(FIXTURE_FEED, code=9)]),
        "week-2": "[]",
        "player-1": body(HISTORY_FEED, [record(HISTORY_FEED)]),
    }
    for name, text in payloads.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    transport = HttpTransport(tmp_path.as_uri() + "/{endpoint}", connections=2, pause=0)
    fetcher = Fetcher(transport, landing, "monday")
    store = Store(spark, f"{tmp_path}/store")

    fetcher.snapshots(leagues(spark, 1, 1), endpoint="snapshot")
    fetcher.fixtures(leagues(spark, 1), first=1, last=2, endpoint="week-%d")
    refresh(landing, store, feeds=[TEAM_FEED, FIXTURE_FEED, PLAYER_FEED])
    landed_df = fetcher.histories(store.players, endpoint="player-%d")
    (tmp_path / "player-1").write_text("changed after the fetch")
    refresh(landing, store, feeds=[HISTORY_FEED])

    expected_responses = [(1, 200, payloads["player-1"]), (2, None, None)]
    assert values(landed_df, "player_id http_status body") == expected_responses
    assert values(store.teams, "name") == [("Åby",)]
    assert values(store.histories, "player_code fixture_code") == [(7, 9)]


def test_records_failures_and_retries_only_transient_errors(spark, landing):
    responses_by_url = {
        "1": [(503, "busy"), (429, "slow down"), (200, "third try")],
        "2": [(None, None)] * 3 + [(200, "too late")],
        "3": [(404, "no such league"), (200, "never asked")],
        "4": [(200, "")],
    }
    transport = HttpTransport(
        "{league_id}", 2, pause=0, get=lambda url, _: responses_by_url[url].pop(0)
    )
    landed_df = Fetcher(transport, landing, "monday").snapshots(
        leagues(spark, 1, 2, 3, 4)
    )
    assert values(landed_df, "league_id http_status body") == [
        (1, 200, "third try"),
        (2, None, None),
        (3, 404, "no such league"),
        (4, 200, ""),
    ]
    assert values(
        summarise_responses(landed_df, "league_id").where("ok"), "league_id"
    ) == [(1,)]


def test_resumed_run_fetches_only_missing_responses(spark, landing):
    ids = list(range(0, 600, 20))
    players_df = create_dataframe(
        spark, PLAYERS, [{"id": player_id} for player_id in [*ids, 20, None]]
    )
    recorded_df = create_dataframe(
        spark, HISTORY_RESPONSES, [response("{}", player_id=20)]
    )
    requested_batches = []

    def transport(requests_df):
        if len(requested_batches) == 1 and should_interrupt:
            raise InterruptedError
        requested_batches.append(
            [player_id for (player_id,) in values(requests_df, "player_id")]
        )
        return RecordedTransport(recorded_df, ["player_id"])(requests_df)

    fetcher, should_interrupt = (
        Fetcher(transport, landing, "monday", requests_per_instalment=15),
        True,
    )
    with pytest.raises(InterruptedError):
        fetcher.histories(players_df)
    assert 0 < len(requested_batches[0]) < len(ids)

    should_interrupt = False
    landed_df = fetcher.histories(players_df)
    assert sorted(sum(requested_batches, [])) == ids
    assert values(landed_df, "player_id http_status") == [
        (n, 200 if n == 20 else 404) for n in ids
    ]


def test_default_batching_preserves_most_responses_after_late_interruption(
    spark, landing
):
    batch_sizes = []

    def transport(requests_df):
        batch_sizes.append(requests_df.count())
        if sum(batch_sizes) > 190:
            raise InterruptedError
        return RecordedTransport(
            create_dataframe(spark, HISTORY_RESPONSES), ["player_id"]
        )(requests_df)

    with pytest.raises(InterruptedError):
        Fetcher(transport, landing, "monday").histories(spark.range(200))
    assert landing.read(HISTORY_RESPONSES).count() > 130


@pytest.mark.parametrize(
    ("charset", "text"),
    [("latin-1", "Åby"), ("utf-8", None), ("no-such-charset", None)],
)
def test_body_is_decoded_with_declared_charset_or_is_none(charset, text):
    assert http_get(f"data:application/json;charset={charset},%C5by", 1) == (200, text)


def test_http_errors_are_returned_as_responses(monkeypatch, tmp_path):
    assert http_get((tmp_path / "missing").as_uri(), 1) == (None, None)

    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 503, "busy", Message(), io.BytesIO(b"try later")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://feed.example/", 1) == (503, "try later")
