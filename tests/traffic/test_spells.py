"""Test that club spells are computed with bounded task sizes."""

from pyspark.sql.functions import broadcast

from tests.building import values
from tests.traffic.measuring import PLAYER_COUNT, traffic
from touchline.reports.form import compute_club_spells


def test_club_spells_task_size_is_bounded(spark, league, small_tasks):
    with traffic(spark) as metrics:
        spells = compute_club_spells(league.histories, broadcast(league.fixtures))
        actual = values(spells, "spell_no team_id first_event last_event")
    assert actual == [(1, 0, 0, 9)] * PLAYER_COUNT + [(2, 1, 10, 19)] * PLAYER_COUNT
    assert metrics.most_rows_in_a_task < 2 * small_tasks
