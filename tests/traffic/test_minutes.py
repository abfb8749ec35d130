"""Test that full-game streaks are computed with bounded task sizes."""

from tests.building import values
from tests.traffic.measuring import MATCHES, PLAYER_COUNT, traffic
from touchline.reports.minutes import compute_minutes_consistency


def test_minutes_consistency_task_size_is_bounded(spark, league, small_tasks):
    with traffic(spark) as metrics:
        actual = values(
            compute_minutes_consistency(league.histories),
            "matches longest_run current_run",
        )
    assert actual == [(MATCHES, 15, 15)] * PLAYER_COUNT
    assert metrics.most_rows_in_a_task < 2 * small_tasks
