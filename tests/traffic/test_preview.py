"""Test that a dry run shuffles the pending rows rather than the full stored table."""

from tests.building import values
from tests.traffic.measuring import FETCHED_PLAYERS, MATCHES, STORED_ROWS, traffic
from touchline.plans.stages import pending_histories


def test_dry_run_does_not_shuffle_stored_table(spark, league, large_batches):
    with traffic(spark) as metrics:
        action_counts = values(
            pending_histories(spark, league.folder).groupBy("action").count()
        )
    assert action_counts == [
        ("insert", FETCHED_PLAYERS),
        ("update", FETCHED_PLAYERS * MATCHES),
    ]
    assert metrics.shuffled_rows < STORED_ROWS
