"""Test that the pre-publish refresh shuffles the loaded rows rather than the full stored tables."""

from tests.traffic.measuring import STORED_ROWS, traffic
from touchline.plans.publish import refresh_and_publish
from touchline.sources.store import Store


def test_stored_table_is_shuffled_only_for_reporting(
    spark, league, large_batches, tmp_path
):
    store = Store.working_copy(league)
    with traffic(spark) as metrics:
        reports = refresh_and_publish(league, store, str(tmp_path))
    assert len(reports) == 6
    assert store.histories.count() > STORED_ROWS
    # Allow one shuffle: the weekly minutes report joins a few columns of every stored match.
    assert metrics.shuffled_rows < 2 * STORED_ROWS
