"""Check squad recommendations against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import chain, combinations, product

import pytest

from tests.building import create_dataframe, rows_to_dicts, squads, values
from touchline.rules import BUDGET, MAX_PLAYERS_PER_CLUB, SQUAD_QUOTAS, TRANSFER_PENALTY
from touchline.schemas import FIXTURES, HISTORIES, PLAYERS
from touchline.squads import queries
from touchline.squads.advice import best_free_transfer, trim_to_budget
from touchline.squads.optimizer import find_best_budget_squad
from touchline.squads.picks import get_current_holdings
from touchline.squads.planner import compute_projected_points, plan_transfers

MARKET_COLUMNS = "code element_type team_id now_cost total_points"
PROJECTIONS_SCHEMA = "player_code bigint, element_type int, team_id bigint, now_cost int, points array<double>"


def holdings(picks_df) -> dict[int, list[int]]:
    codes_by_squad = defaultdict(list)
    for squad_id, code in values(get_current_holdings(picks_df)):
        codes_by_squad[squad_id].append(code)
    return codes_by_squad


def eligible_players(players_df) -> list:
    rows = players_df.select(*MARKET_COLUMNS.split()).dropna().collect()
    return [player for player in rows if player.now_cost > 0]


def brute_force_trim(members: list, player_pool: list) -> tuple:
    squad, swaps = list(members), 0
    for outgoing in sorted(members, key=lambda p: (-p.now_cost, p.code)):
        remaining = [p for p in squad if p != outgoing]
        club_counts = Counter(p.team_id for p in remaining)
        candidates = [
            p
            for p in player_pool
            if p.element_type == outgoing.element_type
            and p.now_cost <= outgoing.now_cost - 10
            and club_counts[p.team_id] < MAX_PLAYERS_PER_CLUB
            and p not in squad
        ]
        if candidates and sum(p.now_cost for p in squad) > BUDGET:
            squad = [
                *remaining,
                min(candidates, key=lambda p: (-p.total_points, p.now_cost, p.code)),
            ]
            swaps += 1
    costs = [sum(p.now_cost for p in state) for state in (members, squad)]
    points = [sum(p.total_points for p in state) for state in (members, squad)]
    return (swaps, *costs, *points, costs[1] <= BUDGET)


@pytest.mark.parametrize("dataset", ["odd", "medium"])
def test_trim_to_budget_matches_brute_force(spark, request, dataset):
    data = request.getfixturevalue(dataset)
    player_pool = eligible_players(data.players)
    expected = []
    for squad_id, codes in holdings(data.picks).items():
        members = [player for player in player_pool if player.code in codes]
        if sum(player.now_cost for player in members) > BUDGET:
            expected.append((squad_id, *brute_force_trim(members, player_pool)))
    assert expected
    assert values(queries.trim_squads_to_budget(spark, data.folder)) == expected


def test_advice_skips_top_players_when_club_limit_is_reached(spark):
    top_players = [(code, 2, 1, 40, 500 + code) for code in range(100, 160)]
    members = [
        (1, 3, 1, 300, 0),
        (2, 3, 1, 300, 0),
        (3, 3, 1, 300, 0),
        (4, 2, 2, 200, 1),
    ]
    rows = rows_to_dicts(MARKET_COLUMNS, [*top_players, *members, (5, 2, 3, 50, 2)])
    players_df = create_dataframe(
        spark, PLAYERS, [{**row, "form": row["total_points"]} for row in rows]
    )
    picks_df = squads(spark, {1: [1, 2, 3, 4]})
    assert values(best_free_transfer(picks_df, players_df)) == [(1, 4, 5, 1.0, 950)]
    assert values(trim_to_budget(picks_df, players_df)) == [
        (1, 1, 1100, 950, 1, 2, True)
    ]


@pytest.mark.parametrize(
    ("seed", "budget"), [(1, 30), (2, 22), (3, 45), (4, 16), (5, 6)]
)
def test_best_budget_squad_matches_brute_force(spark, seed, budget):
    rng = random.Random(seed)
    quotas = {1: 1, 2: 2, 3: 2}
    rows = []
    for code in range(36):
        club = rng.choice([1, 1, 2, 3, 4])
        cost = rng.randint(2, 12)
        rows.append(
            (
                code,
                code % 3 + 1,
                club,
                cost,
                rng.randint(-5, 9) + cost + 9 * (club == 1),
            )
        )
    by_position = [
        combinations([r for r in rows if r[1] == p], n) for p, n in quotas.items()
    ]
    points_by_valid_squad = {
        frozenset(r[0] for r in squad): sum(r[4] for r in squad)
        for squad in (list(chain(*parts)) for parts in product(*by_position))
        if sum(r[3] for r in squad) <= budget
        and max(Counter(r[2] for r in squad).values()) <= 2
    }
    ineligible_rows = [
        (90, 1, None, 2, 99),
        (91, 2, 5, 0, 99),
        (92, 5, 5, 2, 99),
        (93, 3, 5, 2, None),
    ]
    players_df = create_dataframe(
        spark, PLAYERS, rows_to_dicts(MARKET_COLUMNS, rows + ineligible_rows)
    )

    actual = values(
        find_best_budget_squad(players_df, budget, quotas, 2),
        "player_code squad_points",
    )
    assert bool(actual) == bool(points_by_valid_squad)
    if points_by_valid_squad:
        assert (
            points_by_valid_squad[frozenset(code for code, _ in actual)]
            == actual[0][1]
            == max(points_by_valid_squad.values())
        )


def test_best_full_squad_is_valid_and_locally_optimal(spark, medium):
    squad = queries.best_budget_squad(spark, medium.folder).collect()
    club_counts = Counter(p.team_id for p in squad)
    cost = sum(p.now_cost for p in squad)
    assert Counter(p.element_type for p in squad) == SQUAD_QUOTAS
    assert (
        max(club_counts.values()) <= MAX_PLAYERS_PER_CLUB
        and cost == squad[0].squad_cost <= BUDGET
    )

    candidates = [
        p
        for p in eligible_players(medium.players)
        if p.code not in {m.player_code for m in squad}
    ]
    assert not any(
        new.element_type == old.element_type
        and new.total_points > old.total_points
        and cost - old.now_cost + new.now_cost <= BUDGET
        and club_counts[new.team_id] - (new.team_id == old.team_id)
        < MAX_PLAYERS_PER_CLUB
        for old, new in product(squad, candidates)
    )


def test_projections_account_for_fixtures_and_availability(spark):
    players = [
        {"code": 1, "team_id": 1, "chance_of_playing_next_round": 50},
        {"code": 2},
    ]
    histories = rows_to_dicts(
        "player_code event points", [(1, 28, 12), (1, 3, 99), (1, 30, 99)]
    )
    fixtures = [(28, 1, 3), (29, 1, 3), (31, 1, 3), (33, 1, 1), (33, 1, None)]
    projections_df = compute_projected_points(
        create_dataframe(spark, PLAYERS, players),
        create_dataframe(spark, HISTORIES, histories),
        create_dataframe(
            spark, FIXTURES, rows_to_dicts("event a_team a_team_diff", fixtures)
        ),
        horizon=3,
    )
    assert values(projections_df, "player_code points") == [
        (1, [3.0, 0.0, 13.2]),
        (2, [0.0] * 3),
    ]


@pytest.mark.parametrize(
    ("weekly_edge", "second_transfer"),
    [(3.0, (32, 1, 6.0, 0)), (5.0, (31, 2, 15.0, 4))],
)
def test_pays_transfer_penalty_only_if_waiting_costs_more(
    spark, weekly_edge, second_transfer
):
    weekly_points = {1: 0.0, 2: 0.0, 3: 9.0, 4: weekly_edge}
    rows = [(code, 2, code, 50, [points] * 3) for code, points in weekly_points.items()]
    projections_df = spark.createDataFrame(rows, PROJECTIONS_SCHEMA)
    plan_df = plan_transfers(squads(spark, {1: [1, 2, 777]}), projections_df, horizon=3)
    expected = [(31, 1, 27.0, 0), second_transfer]
    assert values(plan_df, "event transfer_no expected_gain penalty") == expected


@pytest.mark.parametrize("size", [16, 40])
def test_oversized_squad_never_buys_already_owned_players(spark, size):
    top_codes = range(15, size + 1)
    rows = [
        (1, 2, 1, 10, [0.0]),
        (99, 2, 99, 10, [1.0]),
        *[(n, 2, n, 10, [9.0]) for n in top_codes],
    ]
    picks_df = squads(spark, {1: range(1, size + 1), 2: [1]})
    plan_df = plan_transfers(
        picks_df, spark.createDataFrame(rows, PROJECTIONS_SCHEMA), horizon=1
    )
    assert values(plan_df, "squad_id sell_code buy_code") == [(1, 1, 99), (2, 1, 15)]


def test_player_priced_above_budget_can_be_swapped(spark):
    rows = [(1, 2, 1, 5000, [0.0]), (2, 2, 2, 4000, [3.0]), (3, 2, 3, 5001, [9.0])]
    projections_df = spark.createDataFrame(rows, PROJECTIONS_SCHEMA)
    plan_df = plan_transfers(squads(spark, {1: [1]}), projections_df, horizon=1)
    assert values(plan_df, "buy_code cost_after") == [(2, 4000)]


@pytest.mark.parametrize("dataset", ["odd", "small"])
def test_planner_selects_best_valid_transfer_at_each_step(spark, request, dataset):
    data = request.getfixturevalue(dataset)
    projections = compute_projected_points(
        data.players, data.histories, data.fixtures
    ).collect()
    players_by_code = {player.player_code: player for player in projections}
    tradable = [
        p
        for p in projections
        if p.element_type in SQUAD_QUOTAS and p.team_id and p.now_cost
    ]
    codes_by_squad = holdings(data.picks)

    plan = values(queries.multi_week_transfer_plan(spark, data.folder))
    assert plan
    for (
        squad_id,
        event,
        transfer_no,
        sell_code,
        buy_code,
        gain,
        penalty,
        cost_after,
    ) in plan:
        members = [
            players_by_code[code]
            for code in codes_by_squad[squad_id]
            if code in players_by_code
        ]
        cost, club_counts = sum(p.now_cost or 0 for p in members), Counter(
            p.team_id for p in members
        )
        gain_by_valid_transfer = {
            (old.player_code, new.player_code): sum(new.points[event - 31 :])
            - sum(old.points[event - 31 :])
            for old, new in product([p for p in members if p in tradable], tradable)
            if new.element_type == old.element_type
            and new.player_code not in codes_by_squad[squad_id]
            and cost - old.now_cost + new.now_cost <= max(cost, BUDGET)
            and club_counts[new.team_id] - (new.team_id == old.team_id)
            < MAX_PLAYERS_PER_CLUB
        }
        assert (
            gain
            == pytest.approx(gain_by_valid_transfer[sell_code, buy_code])
            == max(gain_by_valid_transfer.values())
        )
        assert gain > penalty == (TRANSFER_PENALTY if transfer_no > 1 else 0)
        assert (
            cost_after
            == cost
            - players_by_code[sell_code].now_cost
            + players_by_code[buy_code].now_cost
        )
        codes_by_squad[squad_id] = [
            buy_code if code == sell_code else code for code in codes_by_squad[squad_id]
        ]
