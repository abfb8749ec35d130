"""Tests for reports on a four-club league, with expected results calculated by hand."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.building import create_dataframe, rows_to_dicts, values
from touchline.functions.display import heat_color
from touchline.reports import fixtures as fixture_reports
from touchline.reports.market import build_starter_squad, transfer_leaders
from touchline.reports.minutes import Watchlist, minutes_by_week
from touchline.reports.value import (
    RECENT_VALUE_COLUMN,
    SEASON_VALUE_COLUMN,
    form_vs_season,
    compute_value_correlation,
    value_for_money,
)
from touchline.schemas import FIXTURES, HISTORIES, PLAYERS, TEAMS


@pytest.fixture(scope="module")
def teams(spark):
    return create_dataframe(
        spark,
        TEAMS,
        rows_to_dicts("id short_name", enumerate(["AAA", "BBB", "CCC", "DDD"], 1)),
    )


@pytest.fixture(scope="module")
def outlook(spark, teams):
    matches = [
        (26, 1, 3, 2, 3),
        (31, 1, 2, 2, 4),
        (31, 3, 3, 4, 2),
        (32, 1, 2, 3, 4),
        (32, 4, 5, 1, 2),
        (32, 1, 5, 2, 3),
        (33, 2, 2, 3, 3),
        (34, 1, 3, 4, 4),
        (34, 3, 2, 2, 2),
        (35, 2, 4, 1, 4),
        (36, 3, 3, 1, 2),
    ]
    rows = rows_to_dicts("event h_team h_team_diff a_team a_team_diff", matches)
    return fixture_reports.fixture_outlook(
        create_dataframe(spark, FIXTURES, rows), teams
    )


@pytest.fixture(scope="module")
def players(spark):
    columns = (
        "code second_name team_id element_type now_cost point_per_game total_points"
    )
    rows = [
        (101, "O Dea", 1, 3, 92, Decimal("2.3"), 60, 1_500_000, 200_000),
        (102, "Lee", 1, 3, 50, Decimal("4.0"), 50, 900, 400),
        (103, "Lee", 1, 3, 45, Decimal("3.1"), 55, 700, 200),
        (104, "Müller", 2, 3, 60, Decimal("5.0"), 30, 100, 2100),
        (105, "Roe", 2, 1, 40, Decimal("1.0"), 29, 10, 10),
        (106, "Poe", 2, 5, 55, Decimal("3.0"), 40, 50, 20),
        (107, "Free", 2, 1, 0, Decimal("3.0"), 40, None, 20),
    ]
    return create_dataframe(
        spark, PLAYERS, rows_to_dicts(f"{columns} transfers_in transfers_out", rows)
    )


@pytest.fixture(scope="module")
def histories(spark):
    rows = [
        (101, 24, 90, 10),
        (101, 25, 90, 2),
        (101, 25, 45, 1),
        (101, 26, 90, 2),
        (102, 25, 90, 6),
        (102, 26, 0, 0),
        (103, 25, 30, -1),
        (104, 26, 90, 9),
        (105, 26, 90, 2),
        (106, 26, 0, 0),
        (107, 26, 90, None),
    ]
    return create_dataframe(
        spark, HISTORIES, rows_to_dicts("player_code event minutes_played points", rows)
    )


def collect_in_order(report_df, columns: str) -> list[tuple]:
    return [tuple(row) for row in report_df.select(*columns.split()).collect()]


def test_value_is_rounded_exactly_and_sorted_with_nulls_first(
    players, histories, teams
):
    report_df = value_for_money(players, histories, teams, ["AAA", "BBB"])
    assert collect_in_order(
        report_df, f"player_code {SEASON_VALUE_COLUMN} {RECENT_VALUE_COLUMN}"
    ) == [
        (102, 0.08, 0.12),
        (103, 0.07, -0.02),
        (101, 0.03, 0.02),
        (107, None, None),
        (104, 0.08, 0.15),
    ]


def test_form_vs_season_sums_recent_points(players, histories, teams):
    report_df = form_vs_season(players, histories, teams, ["AAA", "BBB"])
    expected = [(101, 5), (102, 6), (103, -1), (104, 9), (107, None)]
    assert collect_in_order(report_df, "player_code last_5_total_points") == expected


def test_minutes_are_summed_across_shared_surnames_and_double_gameweeks(
    players, histories, teams
):
    report_df = minutes_by_week(
        players, histories, teams, [Watchlist("AAA", ["Lee", "O Dea"], 50)]
    )
    assert collect_in_order(report_df, "event second_name minutes_played") == [
        (25, "Lee", 120),
        (26, "Lee", 0),
        (24, "O Dea", 90),
        (25, "O Dea", 135),
        (26, "O Dea", 90),
    ]


def test_outlook_skips_blank_gameweeks_and_requires_full_horizon(outlook):
    assert values(outlook.drop("week", "team")) == [
        ("AAA", 2.0, 2.83, 2.9),
        ("BBB", 4.0, 3.0, 3.0),
        ("CCC", 3.0, 3.33, 3.0),
        ("DDD", 2.0, 3.67, None),
    ]


def test_easiest_fixtures_breaks_ties_but_shortlist_keeps_them(outlook):
    easiest_df = fixture_reports.easiest_fixtures(outlook, count=1)
    assert set(values(easiest_df, "short_name next_3_color next_5_color")) == {
        ("AAA", "rgb(255.0, 174.9375, 174.9375)", "rgb(255.0, 171.875, 171.875)")
    }
    this_week_df = fixture_reports.select_easiest_clubs(outlook, count=1).where(
        "shortlist = 'this_week'"
    )
    assert values(this_week_df, "short_name") == [("AAA",), ("DDD",)]


def test_overlaps_are_set_intersections(spark):
    clubs_by_shortlist = {"this_week": "ABCDE", "next_3": "BCFG", "next_5": "ACFGH"}
    rows = [
        (name, ord(club), club)
        for name, clubs in clubs_by_shortlist.items()
        for club in clubs
    ]
    shortlists_df = spark.createDataFrame(
        rows, "shortlist string, team bigint, short_name string"
    )
    overlaps_df = fixture_reports.with_overlaps(shortlists_df).exceptAll(shortlists_df)
    assert values(overlaps_df, "shortlist short_name") == [
        ("all_three", "C"),
        *[("next_3_and_5", club) for club in "CFG"],
    ]


def test_heat_colors_are_clamped(spark):
    difficulties_df = spark.createDataFrame(
        [(0.5,), (1.0,), (2.0,), (7.0,), (None,)], "d double"
    )
    colors = [row[0] for row in difficulties_df.select(heat_color(col("d"))).collect()]
    levels = ["255.0", "255.0", "211.25", "80.0"]
    assert colors == [*[f"rgb(255.0, {level}, {level})" for level in levels], None]


def test_transfer_leaders_rank_ties_equally_with_nulls_first(players, teams):
    columns = "player_code player_type formatted_net_transfers group_rank cell_color"
    assert values(transfer_leaders(players, teams, count=2), columns) == [
        (101, "Midfielder", "1,300,000", 1, "rgb(255, 255, 204)"),
        (102, "Midfielder", "500", 2, "rgb(255, 255, 204)"),
        (103, "Midfielder", "500", 2, "rgb(255, 255, 204)"),
        (105, "Goal Keeper", "0", 2, "rgb(102, 204, 255)"),
        (106, None, "30", 1, "rgb(255, 204, 255)"),
        (107, "Goal Keeper", None, 1, "rgb(102, 204, 255)"),
    ]


def test_starter_squad_respects_position_quotas(players, teams):
    squad_df = build_starter_squad(players, teams, quotas={1: 1, 3: 2}, budget=136)
    assert values(squad_df, "player_code pick squad_cost within_budget") == [
        (101, 1, 137, False),
        (103, 2, 137, False),
        (107, 1, 137, False),
    ]


def test_correlation_is_null_for_constant_ratios(spark, histories):
    rows = [(101, 3, 30, 23, Decimal("0.7")), (102, 3, 30, 69, Decimal("2.1"))]
    columns = "code element_type total_points now_cost point_per_game"
    report_df = compute_value_correlation(
        create_dataframe(spark, PLAYERS, rows_to_dicts(columns, rows)), histories
    )
    assert values(report_df) == [(3, 2, None, None, None)]
