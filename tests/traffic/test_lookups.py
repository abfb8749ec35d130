"""Test that ID lookups either avoid shuffling the records or keep task sizes bounded."""

import pytest

from tests.building import create_dataframe, rows_to_dicts, values
from tests.traffic.measuring import traffic
from touchline.feeds.lookups import resolve_distinct_ids
from touchline.operators import joins
from touchline.schemas import FIXTURES, PLAYERS, TEAMS

ID_COUNT = 100


@pytest.mark.parametrize(
    ("broadcast_rows", "shuffles"), [(ID_COUNT, 0), (ID_COUNT // 2, 2)]
)
def test_lookup_task_size_is_bounded(
    spark, small_tasks, monkeypatch, broadcast_rows, shuffles
):
    monkeypatch.setattr(joins.may_broadcast, "__defaults__", (broadcast_rows,))
    known_ids = range(1, ID_COUNT)
    players = create_dataframe(
        spark,
        PLAYERS,
        rows_to_dicts("code id team_id", [(-n, n, 1) for n in known_ids]),
    )
    fixtures = create_dataframe(
        spark, FIXTURES, rows_to_dicts("code id", [(-n, n) for n in known_ids])
    )
    teams = create_dataframe(spark, TEAMS, rows_to_dicts("id short_name", [(1, "AAA")]))
    records = spark.range(ID_COUNT**2).selectExpr(
        f"id DIV {ID_COUNT} AS element",
        f"id % {ID_COUNT} AS fixture",
        "1L AS opponent_team",
    )
    with traffic(spark) as metrics:
        resolved_df = resolve_distinct_ids(records, players, fixtures, teams)
        actual = values(
            resolved_df, "element fixture player_code fixture_code team opponent_name"
        )
    assert actual == [
        (p, m, -p or None, -m or None, "AAA" if p else None, "AAA")
        for p in range(ID_COUNT)
        for m in range(ID_COUNT)
    ]
    assert metrics.most_rows_in_a_task < 2 * small_tasks
    assert metrics.shuffled_rows // ID_COUNT**2 == shuffles
