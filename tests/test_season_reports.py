"""Tests for season reports, using inputs small enough to verify by hand."""

import pytest

from tests.building import create_dataframe, rows_to_dicts, values
from touchline.reports import form
from touchline.reports.fixtures import (
    find_blank_and_double_gameweeks,
    compute_difficulty_lookahead,
)
from touchline.reports.market import find_price_changes, get_weekly_transfer_leaders
from touchline.reports.minutes import compute_minutes_consistency
from touchline.reports.results import compute_club_results
from touchline.reports.value import assign_value_quadrants
from touchline.schemas import FIXTURES, HISTORIES, PLAYERS, TEAMS


@pytest.fixture
def table(spark):
    return lambda table_def, columns, rows: create_dataframe(
        spark, table_def, rows_to_dicts(columns, rows)
    )


def test_lookahead_skips_blank_gameweeks_and_requires_full_window_for_mean(table):
    difficulties = [
        (1, 2),
        (1, 2),
        (1, 5),
        (2, 1),
        (5, 2),
        (6, 3),
        (7, 4),
        (8, None),
        (None, 1),
    ]
    fixtures = table(
        FIXTURES, "h_team event h_team_diff", [(7, *row) for row in difficulties]
    )
    assert values(compute_difficulty_lookahead(fixtures)) == [
        (7, 1, 3.5, 1, 2, 3, 4, 2.17, 2.7),
        (7, 2, 1, 2, 3, 4, None, 2, None),
        (7, 5, 2, 3, 4, None, None, 3, None),
        (7, 6, 3, 4, *[None] * 5),
        (7, 7, 4, *[None] * 6),
        (7, 8, *[None] * 7),
    ]


def test_classifies_gameweeks_by_match_count(table):
    matches = [
        (1, 7, 8),
        (3, 7, None),
        (3, 9, 7),
        (4, 7, 8),
        (4, 7, 9),
        (4, 8, 7),
        (None, 7, 8),
    ]
    fixtures = table(FIXTURES, "event h_team a_team", matches)
    gameweeks = find_blank_and_double_gameweeks(
        fixtures, table(TEAMS, "id short_name", [(7, "A")]), last=4
    )
    assert values(gameweeks, "week matches home_matches kind") == [
        (2, 0, 0, "blank"),
        (3, 2, 1, "double"),
        (4, 3, 2, "crowded"),
    ]


def test_unplayed_match_is_not_counted_as_draw(table):
    matches = [
        (1, 3, 7, 9, 2, 1),
        (2, 1, 9, 7, 3, 0),
        (3, 2, 7, 9, 0, 0),
        (4, 30, 7, 9, 0, 0),
    ]
    fixtures = table(FIXTURES, "code event h_team a_team h_score a_score", matches)
    assert values(
        compute_club_results(
            fixtures, table(TEAMS, "id short_name", [(7, "A"), (8, "B")])
        )
    ) == [
        (7, "A", 3, 1, 1, 1, 2, 4, 4, "LDW"),
        (8, "B", 0, 0, 0, 0, 0, 0, 0, ""),
    ]


def test_rolling_form_uses_played_matches_in_five_gameweek_range(table):
    history_rows = [
        (1, 90, 10),
        (2, 0, 1),
        (5, 90, 2),
        (5, 90, 2),
        (6, 90, None),
        (11, 0, 0),
    ]
    columns = "player_code event minutes_played points"
    histories = table(HISTORIES, columns, [(1, *row) for row in history_rows])
    assert values(form.compute_rolling_form(histories)) == [
        (1, 1, 1, 10, 10.0, 10),
        (1, 2, 1, 10, 10.0, 11),
        (1, 5, 3, 14, 4.67, 15),
        (1, 6, 3, 4, 2.0, 15),
        (1, 11, 0, None, None, 15),
    ]


def test_team_of_the_week_has_valid_formation(table):
    by_position = {1: [20, 19], 2: [1, 1, 1, 1], 3: [9] * 6, 4: [5, 0]}
    points = {
        10 * pos + n: p
        for pos, scores in by_position.items()
        for n, p in enumerate(scores)
    }
    players = table(
        PLAYERS, "code element_type", [(code, code // 10) for code in points]
    )
    histories = table(
        HISTORIES, "event player_code points", [(1, *p) for p in points.items()]
    )
    expected_codes = [10, 20, 21, 22, 23, 30, 31, 32, 33, 34, 40]
    team = form.select_team_of_the_week(histories, players)
    assert values(team, "player_code team_points") == [
        (code, 74) for code in expected_codes
    ]


def test_returning_to_club_starts_new_spell(table):
    fixtures = table(
        FIXTURES, "code event h_team a_team", [(n, n, 7, 8) for n in range(1, 6)]
    )
    history_rows = [
        (1, True, 2),
        (2, True, None),
        (3, False, 5),
        (4, None, 9),
        (5, True, 1),
    ]
    columns = "player_code fixture_code was_home points"
    histories = table(HISTORIES, columns, [(1, *row) for row in history_rows])
    assert values(form.compute_club_spells(histories, fixtures)) == [
        (1, 1, 7, 1, 2, 2, 2),
        (1, 2, 8, 3, 3, 1, 5),
        (1, 3, 7, 5, 5, 1, 1),
    ]


def test_points_are_aggregated_by_own_difficulty_and_by_opponent(table):
    columns = "code h_team h_team_diff a_team a_team_diff"
    fixtures = table(FIXTURES, columns, [(1, 7, 2, 8, 4), (2, 7, 2, 8, 4)])
    history_rows = [
        (1, 1, True, 90, 6, 1),
        (2, 1, True, 5, 1, None),
        (1, 2, True, 90, 2, 0),
    ]
    history_rows += [(3, 1, False, 90, 5, 0), (3, 2, False, 0, 0, 0)]
    columns = "player_code fixture_code was_home minutes_played points cs"
    histories = table(HISTORIES, columns, history_rows)
    tables = (
        histories,
        fixtures,
        table(PLAYERS, "code element_type", [(1, 2), (2, 2), (3, 2)]),
    )
    assert values(form.compute_points_by_difficulty(*tables)) == [
        (2, 2, True, 3, 2, 3.0, 2.0, pytest.approx(1 / 3)),
        (2, 4, False, 1, 1, 5.0, 5.0, 0.0),
    ]
    assert values(form.compute_points_conceded(*tables)) == [
        (7, 2, 1, 5, 5.0, 1),
        (8, 2, 2, 9, 4.5, 2),
    ]


def test_price_changes_use_last_match_of_each_gameweek(table):
    prices = [
        (1, 1, 50, 900),
        (2, 2, 99, 0),
        (2, 3, 50, 700),
        (5, 4, 52, None),
        (6, 5, 51, 0),
    ]
    columns = "player_code event fixture_code price transfers_balance"
    histories = table(HISTORIES, columns, [(1, *price) for price in prices])
    assert values(find_price_changes(histories)) == [
        (1, 5, 2, 50, 52, 700, 2),
        (1, 6, 5, 52, 51, None, 1),
    ]


def test_weekly_transfers_are_not_summed_over_double_gameweek(table):
    transfers = [(1, 1, 5), (1, 1, 5), (2, 1, 8), (3, 1, 8), (1, 2, 1)]
    histories = table(HISTORIES, "player_code event transfers_balance", transfers)
    players = table(PLAYERS, "code element_type", [(1, 2), (2, 2), (3, 2)])
    assert values(get_weekly_transfer_leaders(histories, players, count=1)) == [
        (1, 2, 2, 8, 1, None),
        (1, 3, 2, 8, 1, None),
        (2, 1, 2, 1, 1, 3),
    ]


def test_full_game_streaks_span_gameweek_gaps(table):
    minutes = [(1, 1, 90), (1, 9, 90), (1, 25, 0), (1, 26, 60), (1, 27, None)]
    consistency = compute_minutes_consistency(
        table(HISTORIES, "player_code event minutes_played", minutes)
    )
    assert values(consistency) == [
        (1, 4, 3, 60.0, pytest.approx(1350**0.5), 2, 1, -60.0)
    ]


def test_assigns_each_value_quadrant(table):
    quadrants = {"bargain": (6, 6), "rising": (2, 6), "fading": (6, 2), "poor": (2, 2)}
    player_points = list(enumerate(quadrants.values()))
    player_rows = [(code, season, 2, 50, 30) for code, (season, _) in player_points]
    players = table(
        PLAYERS, "code point_per_game element_type now_cost total_points", player_rows
    )
    history_rows = [(code, recent, 25, 90) for code, (_, recent) in player_points]
    histories = table(
        HISTORIES, "player_code points event minutes_played", history_rows
    )
    result = assign_value_quadrants(players, histories)
    assert values(result, "player_code quadrant") == list(enumerate(quadrants))
