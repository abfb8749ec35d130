"""Test that RecordedTransport does not shuffle unrequested response bodies."""

from tests.building import create_dataframe, response, values
from tests.traffic.measuring import noise, traffic
from touchline.schemas import HISTORY_RESPONSES
from touchline.sources.transport import RecordedTransport


def test_transport_shuffles_only_requested_responses(spark):
    recorded = [response(noise(n, 10_000), player_id=n) for n in range(100)]
    transport = RecordedTransport(
        create_dataframe(spark, HISTORY_RESPONSES, recorded), ["player_id"]
    )
    requests = spark.range(0, 101, 50).selectExpr("id AS player_id", "id AS pull_id")
    transport(requests)
    with traffic(spark) as metrics:
        responses = values(transport(requests), "player_id http_status body")
    assert responses == [
        (0, 200, noise(0, 10_000)),
        (50, 200, noise(50, 10_000)),
        (100, 404, None),
    ]
    assert metrics.shuffled_bytes < 100_000
