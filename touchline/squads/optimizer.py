"""Exact solver for the highest-scoring valid squad."""

from collections.abc import Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, inline, row_number

from touchline.functions.nulls import all_not_null
from touchline.rules import BUDGET, MAX_PLAYERS_PER_CLUB, SQUAD_QUOTAS
from touchline.squads.shortlists import get_candidates, build_shortlists_by_price

ClubPlayers = list[dict]


def find_best_budget_squad(
    players: DataFrame,
    budget: int = BUDGET,
    quotas: Mapping[int, int] = SQUAD_QUOTAS,
    club_cap: int = MAX_PLAYERS_PER_CLUB,
) -> DataFrame:
    """Return the squad with the most season points within the quotas, budget and club cap.

    A player not shortlisted at their own price can be replaced, in any squad, by a shortlisted
    one who costs no more and scores no less. Spark therefore prunes the candidates to at most one
    shortlist per position and affordable price, and a knapsack solver finds the optimum among
    them. The result is empty if no squad is feasible.
    """
    affordable = get_candidates(players, col("total_points")).where(
        all_not_null("team_id")
        & col("element_type").isin(*quotas)
        & (col("now_cost") <= budget)
    )
    candidates = (
        build_shortlists_by_price(affordable, sum(quotas.values()), club_cap)
        .select("element_type", "price", inline("shortlist"))
        .where(col("now_cost") == col("price"))
        .selectExpr(
            "element_type",
            "player_code",
            "team_id",
            "now_cost",
            "merit AS total_points",
        )
    )

    def select_squad(table: pa.Table) -> pa.Table:
        selected = table.take(
            pa.array(_solve(table.to_pylist(), quotas, budget, club_cap), pa.int64())
        )
        for total_col, source_col in (
            ("squad_points", "total_points"),
            ("squad_cost", "now_cost"),
        ):
            values = selected[source_col].to_pylist()
            selected = selected.append_column(
                total_col, pa.array([sum(values)] * len(values), pa.int64())
            )
        return selected

    schema = f"{candidates.schema.toDDL()}, squad_points bigint, squad_cost bigint"
    position_window = Window.partitionBy("element_type").orderBy(
        desc("total_points"), "player_code"
    )
    squad = candidates.groupBy().applyInArrow(select_squad, schema)
    return squad.select(
        "element_type",
        row_number().over(position_window).alias("pick"),
        *squad.columns[1:],
    )


def _solve(
    players: list[dict], quotas: Mapping[int, int], budget: int, club_cap: int
) -> list[int]:
    """Return the indices of the players in the optimal squad.

    Each player's knapsack weights are stored in `uses`: one slot in their position, and their
    cost above that position's minimum.
    """
    min_costs = {
        position: min(
            (p["now_cost"] for p in players if p["element_type"] == position), default=0
        )
        for position in quotas
    }
    spare_budget = budget - sum(
        min_costs[position] * quota for position, quota in quotas.items()
    )
    if spare_budget < 0:
        return []
    for index, player in enumerate(players):
        position_slots = [
            int(position == player["element_type"]) for position in quotas
        ]
        extra_cost = player["now_cost"] - min_costs[player["element_type"]]
        player.update(index=index, uses=(*position_slots, extra_cost))
    players.sort(key=lambda player: (player["team_id"], player["player_code"]))
    clubs = [
        list(club) for _, club in groupby(players, lambda player: player["team_id"])
    ]
    return _select_members(clubs, (*quotas.values(), spare_budget), club_cap)


def _select_members(
    clubs: list[ClubPlayers], capacity: tuple[int, ...], club_cap: int
) -> list[int]:
    """Select the optimal players by recursively splitting `capacity` between halves of `clubs`.

    Divide and conquer reconstructs the solution while keeping only a few score tables in memory.
    """
    num_slots = sum(capacity[:-1])
    if num_slots == 0 or not clubs or (len(clubs) == 1 and num_slots > club_cap):
        return []
    if len(clubs) == 1:
        # This club's allocation is within the cap, so its players can be treated independently.
        clubs = [[player] for player in clubs[0]]
    if len(clubs) == 1:
        is_feasible = np.isfinite(
            _compute_best_scores(clubs, capacity, club_cap)[capacity]
        )
        return [clubs[0][0]["index"]] if is_feasible else []

    left = clubs[: len(clubs) // 2]
    right = clubs[len(clubs) // 2 :]
    scores = _compute_best_scores(left, capacity, club_cap) + np.flip(
        _compute_best_scores(right, capacity, club_cap)
    )
    left_capacity = np.unravel_index(scores.argmax(), scores.shape)
    if not np.isfinite(scores[left_capacity]):
        return []
    right_capacity = tuple(np.subtract(capacity, left_capacity))
    return _select_members(left, left_capacity, club_cap) + _select_members(
        right, right_capacity, club_cap
    )


def _compute_best_scores(
    clubs: list[ClubPlayers], capacity: tuple[int, ...], club_cap: int
) -> np.ndarray:
    """Tabulate the maximum points by exact count per position and cost limit, up to `capacity`."""
    best_scores = np.full([limit + 1 for limit in capacity], -np.inf)
    best_scores[(0,) * (len(capacity) - 1)] = 0.0
    for club in clubs:
        # tables[n] holds the best scores using at most n players from this club.
        tables = [best_scores, *[best_scores.copy() for _ in club[:club_cap]]]
        for player in club:
            if np.any(np.greater(player["uses"], capacity)):
                continue
            with_player = tuple(slice(weight, None) for weight in player["uses"])
            without_player = tuple(
                slice(limit + 1 - weight)
                for limit, weight in zip(capacity, player["uses"])
            )
            for n in reversed(range(1, len(tables))):
                target = tables[n][with_player]
                np.maximum(
                    target,
                    tables[n - 1][without_player] + player["total_points"],
                    out=target,
                )
        best_scores = tables[-1]
    return best_scores
