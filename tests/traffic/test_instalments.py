"""Test that each fetch batch requests a disjoint key range."""

from tests.building import create_dataframe, values
from touchline.schemas import HISTORY_RESPONSES, SNAPSHOT_RESPONSES
from touchline.sources.dataset import Dataset
from touchline.sources.fetch import Fetcher
from touchline.sources.transport import RecordedTransport


def test_skewed_ids_are_requested_in_equal_sized_batches(spark, tmp_path):
    recorded = RecordedTransport(
        create_dataframe(spark, HISTORY_RESPONSES), ["player_id"]
    )
    batches = []

    def spy_transport(requests):
        batches.append([player_id for (player_id,) in values(requests, "player_id")])
        return recorded(requests)

    players = spark.range(40).selectExpr("id * id * id AS id")
    Fetcher(spy_transport, Dataset(spark, str(tmp_path)), "monday").histories(players)
    assert batches == [
        [n**3 for n in range(start, start + 10)] for start in range(0, 40, 10)
    ]


def test_null_league_id_is_requested_once(spark, tmp_path):
    ids = [(1,), (2,), (2**63 - 1,), (None,)]
    recorded = RecordedTransport(
        create_dataframe(spark, SNAPSHOT_RESPONSES), ["league_id"]
    )
    fetcher = Fetcher(recorded, Dataset(spark, str(tmp_path)), "monday")
    responses = fetcher.snapshots(spark.createDataFrame(ids, "league_id bigint"))
    assert values(responses, "league_id") == ids
