"""Test that duplicate key detection shuffles only keys from pulls that may contain duplicates."""

from tests.building import values
from tests.traffic.measuring import traffic
from touchline.feeds.rows import rejected_pulls
from touchline.schemas import HISTORIES

CANDIDATES_SCHEMA = (
    "pull_id long, response_id long, player_code long, fixture_code long, fault string"
)


def test_keys_are_not_shuffled_for_pulls_with_one_response_per_player(spark):
    rows = [(p // 2, p, p, match, None) for p in range(100) for match in range(50)]
    same_match = (0, 500, 0, 7, None)
    other_match = (1, 501, 2, 50, None)
    redelivered = rows[-1]
    candidates = spark.createDataFrame(
        [*rows, same_match, other_match, redelivered], CANDIDATES_SCHEMA
    )
    with traffic(spark) as metrics:
        assert values(rejected_pulls(candidates, HISTORIES)) == [
            (0, "repeated_key", 500)
        ]
    assert metrics.shuffled_rows < len(rows) / 5
