"""Test that a backfill shuffles the loaded rows rather than the full stored tables."""

from tests.building import values
from tests.traffic.measuring import FETCHED_PLAYERS, MATCHES, STORED_ROWS, traffic
from touchline.plans.queries import backfill_date_range


def test_backfill_does_not_shuffle_stored_table(spark, league, large_batches):
    with traffic(spark) as metrics:
        changes = backfill_date_range(spark, league.folder)
    action_counts = values(changes.groupBy("action").count())
    assert action_counts == [
        ("insert", FETCHED_PLAYERS),
        ("update", FETCHED_PLAYERS * MATCHES),
    ]
    assert metrics.shuffled_rows < STORED_ROWS
