"""Test that backfilling an earlier date neither shuffles nor modifies an already loaded table."""

from datetime import date

from tests.traffic.measuring import STORED_ROWS, traffic
from touchline.feeds.payloads import HISTORY_FEED
from touchline.plans.refresh import backfill
from touchline.sources.store import Store


def test_late_backfill_does_not_shuffle_stored_table(spark, league, large_batches):
    store = Store.working_copy(league)
    earlier = date(2022, 3, 15)
    later = date(2022, 3, 16)
    backfill(league, store, later, later, feeds=[HISTORY_FEED])
    with traffic(spark) as metrics:
        result = backfill(league, store, earlier, later, feeds=[HISTORY_FEED])
    assert result.changes().isEmpty()
    assert metrics.shuffled_rows < STORED_ROWS
