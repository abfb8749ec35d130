"""Transfer planning for every manager over the upcoming gameweeks."""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.functions.nulls import all_not_null
from touchline.functions.numbers import zero_if_null, total
from touchline.operators.joins import attach
from touchline.operators.partitioning import spread_by
from touchline.reports.fixtures import below_middle, explode_fixture_sides
from touchline.rules import (
    BUDGET,
    MAX_PLAYERS_PER_CLUB,
    FREE_TRANSFERS,
    LAST_PLAYED_WEEK,
    PLANNING_HORIZON,
    PLANNING_WEEK,
    SQUAD_QUOTAS,
    TRANSFER_PENALTY,
)
from touchline.session import checkpointed, create_empty_df
from touchline.squads.picks import get_current_holdings
from touchline.squads.shortlists import get_shortlist_depth, build_shortlists_by_price

PLAN_SCHEMA = (
    "squad_id bigint, event int, transfer_no int, sell_code bigint, buy_code bigint,"
    " expected_gain double, penalty int, cost_after bigint"
)

# Form is measured over FORM_WEEKS gameweeks. A match's projected points rise by the adjustment
# fraction for each difficulty level below the midpoint, and fall by it for each level above.
FORM_WEEKS = 10
ADJUSTMENT_PER_DIFFICULTY_LEVEL = 0.1

_SLOTS_PER_TASK = 300_000
_SLOTS_PER_CHUNK = 16_000
_PRICE_BITS = 48
_NO_CLUB = np.iinfo(np.int64).min
_MIN_GAIN = 1e-9


def compute_projected_points(
    players: DataFrame,
    histories: DataFrame,
    fixtures: DataFrame,
    week: int = PLANNING_WEEK,
    horizon: int = PLANNING_HORIZON,
    last_played: int = LAST_PLAYED_WEEK,
) -> DataFrame:
    """Project each player's weekly `points` for `horizon` weeks starting at `week`.

    The base rate is the player's recent points per club match, including matches they missed. It
    is scaled by the number and difficulty of the club's matches each week and, in the first week,
    by the player's chance of playing if known.
    """
    form_week_range = (last_played - FORM_WEEKS + 1, last_played)
    recent_points = (
        histories.where(col("event").between(*form_week_range))
        .groupBy(col("player_code").alias("code"))
        .agg(total("points").alias("earned"))
    )
    multiplier = 1 + ADJUSTMENT_PER_DIFFICULTY_LEVEL * zero_if_null(
        below_middle("difficulty")
    )
    schedules = (
        explode_fixture_sides(
            fixtures.where(col("event") >= min(week, form_week_range[0]))
        )
        .where(all_not_null("team"))
        .groupBy(col("team").alias("team_id"))
        .agg(
            count_if(col("week").between(*form_week_range)).alias("club_matches"),
            *[
                F.sum(when(col("week") == week + offset, multiplier)).alias(
                    f"ease_{offset}"
                )
                for offset in range(horizon)
            ],
        )
    )
    base_rate = try_divide(col("earned"), col("club_matches"))
    weekly_points = [
        zero_if_null(base_rate * col(f"ease_{offset}")) for offset in range(horizon)
    ]
    weekly_points[0] *= coalesce(col("chance_of_playing_next_round") / 100, lit(1.0))
    return attach(
        players.join(recent_points, "code", "left"), schedules, ["team_id"]
    ).select(
        col("code").alias("player_code"),
        "element_type",
        "team_id",
        "now_cost",
        array(*[F.round(points, 4) for points in weekly_points]).alias("points"),
    )


def plan_transfers(
    picks: DataFrame,
    projections: DataFrame,
    week: int = PLANNING_WEEK,
    horizon: int = PLANNING_HORIZON,
    budget: int = BUDGET,
) -> DataFrame:
    """Plan each current squad's transfers from `compute_projected_points`, one row per transfer.

    A transfer's `expected_gain` is the difference in projected points from its week to the end of
    the horizon, including bench slots. The best free transfer is made each week. Penalised
    transfers are added only while they beat using free transfers alone for the rest of the
    horizon. Transfers keep the same position, respect the club cap, and never push a squad over
    budget or raise the cost of one that is already over.

    Squads of similar size are planned together in vectorised batches. Each task receives a bucket
    of squads and one shortlist per week, position and price, regardless of the number of players.
    """
    is_tradable = (
        col("element_type").isin(*SQUAD_QUOTAS)
        & all_not_null("team_id")
        & (col("now_cost") > 0)
    )
    projections = checkpointed(
        projections.withColumn("element_type", when(is_tradable, col("element_type")))
    )
    candidates = (
        projections.where(all_not_null("element_type"))
        .withColumn("ahead", explode(lit(list(range(horizon)))))
        .withColumn("merit", _sum_remaining_points(col("ahead"), horizon))
    )
    squads = checkpointed(_aggregate_squad_members(picks, projections, horizon))
    parallelism = squads.sparkSession.sparkContext.defaultParallelism
    schema = to_arrow_schema(StructType.fromDDL(PLAN_SCHEMA))

    def plan_bucket(bucket: pa.Table, shortlists: pa.Table) -> pa.Table:
        tables = (
            _Planner(shortlists, week, horizon, budget).plan(bucket)
            if bucket and shortlists
            else ()
        )
        return pa.concat_tables(
            [schema.empty_table(), *(table.cast(schema) for table in tables)]
        )

    def plan_for_depth(depth: int, num_squads: int) -> DataFrame:
        num_buckets = max(parallelism, num_squads * depth // _SLOTS_PER_TASK)
        bucketed_squads = squads.where(col("depth") == depth).withColumn(
            "share", pmod(xxhash64("squad_id"), lit(num_buckets)).cast("int")
        )
        shortlists = build_shortlists_by_price(
            candidates, depth, group=["ahead", "element_type"]
        ).withColumn("share", explode(sequence(lit(0), lit(num_buckets - 1))))
        left, right = (
            spread_by(df, col("share")).groupBy("share")
            for df in (bucketed_squads, shortlists)
        )
        return left.cogroup(right).applyInArrow(plan_bucket, PLAN_SCHEMA)

    plans = [plan_for_depth(*row) for row in squads.groupBy("depth").count().collect()]
    return reduce(
        DataFrame.union, plans, create_empty_df(squads.sparkSession, PLAN_SCHEMA)
    )


def _aggregate_squad_members(
    picks: DataFrame, projections: DataFrame, horizon: int
) -> DataFrame:
    """Return one row per current squad with its `members` and required shortlist `depth`."""
    member = struct(
        "player_code",
        zero_if_null("element_type").alias("element_type"),
        coalesce("team_id", lit(_NO_CLUB)).alias("team_id"),
        zero_if_null("now_cost").alias("now_cost"),
        coalesce("points", lit([0.0] * horizon)).alias("points"),
    )
    return (
        get_current_holdings(picks)
        .join(projections, "player_code", "left")
        .groupBy("squad_id")
        .agg(sort_array(collect_list(member)).alias("members"))
        .withColumn("depth", get_shortlist_depth(size("members")))
    )


def _sum_remaining_points(week_offset: Column, horizon: int) -> Column:
    return aggregate(
        F.slice("points", week_offset + 1, horizon), lit(0.0), lambda acc, x: acc + x
    )


class _Players(NamedTuple):
    """Columnar player data, indexed either by player or by (squad, slot)."""

    player_code: np.ndarray
    element_type: np.ndarray
    team_id: np.ndarray
    now_cost: np.ndarray
    points: np.ndarray

    @classmethod
    def of(
        cls, rows: pa.StructArray, element_type: np.ndarray, horizon: int
    ) -> "_Players":
        """Build the arrays from `rows`, with a sentinel at index 0 that is never bought or sold."""
        points = rows.field("points").flatten().to_numpy().reshape(-1, horizon)
        return cls(
            np.append(0, rows.field("player_code")),
            np.append(0, element_type),
            np.append(_NO_CLUB, rows.field("team_id")),
            np.append(0, rows.field("now_cost")),
            np.vstack([np.zeros(horizon), points]),
        )

    def take(self, index) -> "_Players":
        return _Players(*[values[index] for values in self])

    def put(self, index, replacements: "_Players") -> None:
        for values, new_values in zip(self, replacements):
            values[index] = new_values

    def worth(self, week_offset: int) -> np.ndarray:
        return self.points[..., week_offset:].sum(axis=-1)


def _build_padded_indexes(sizes: np.ndarray) -> np.ndarray:
    """Return 1-based indices into the flattened lists, with one zero-padded row per list."""
    columns = np.arange(sizes.max())
    return np.where(
        columns < sizes[:, None], (np.cumsum(sizes) - sizes)[:, None] + columns + 1, 0
    )


class _Planner:
    """Vectorised transfer search over shortlists sorted by week, position and price."""

    def __init__(self, shortlists: pa.Table, week: int, horizon: int, budget: int):
        self.week = week
        self.horizon = horizon
        self.budget = budget
        sort_cols = ("ahead", "element_type", "price")
        shortlists = shortlists.sort_by([(name, "ascending") for name in sort_cols])
        week_offset, position, price = (
            shortlists[name].to_numpy().astype(np.int64) for name in sort_cols
        )
        candidate_lists = shortlists["shortlist"].combine_chunks()
        sizes = candidate_lists.value_lengths().to_numpy()
        self.rungs = self._rung(week_offset, position, price)
        self.shortlists = _build_padded_indexes(sizes)
        self.offers = _Players.of(
            candidate_lists.flatten(), np.repeat(position, sizes), horizon
        )
        self.offers.points[0] = -np.inf

    @staticmethod
    def _rung(
        week_offset: np.ndarray | int, position: np.ndarray, price: np.ndarray | int
    ) -> np.ndarray:
        return (
            (week_offset * (max(SQUAD_QUOTAS) + 1) + position) << _PRICE_BITS
        ) + price

    def plan(self, bucket: pa.Table) -> Iterator[pa.Table]:
        """Yield transfers for a bucket of squads, in chunks padded to the largest squad size."""
        member_lists = bucket["members"].combine_chunks()
        rows = member_lists.flatten()
        slots = _build_padded_indexes(member_lists.value_lengths().to_numpy())
        members = _Players.of(rows, rows.field("element_type").to_numpy(), self.horizon)
        squad_ids = bucket["squad_id"].to_numpy()
        chunk_size = max(1, _SLOTS_PER_CHUNK // slots.shape[1])
        for start in range(0, len(squad_ids), chunk_size):
            chunk = slice(start, start + chunk_size)
            yield from self._transfers(squad_ids[chunk], members.take(slots[chunk]))

    def _transfers(self, squad_ids: np.ndarray, squads: _Players) -> Iterator[pa.Table]:
        """Yield one table of accepted transfers per week and transfer number."""
        for week_offset in range(self.horizon):
            active = np.arange(len(squad_ids))
            transfer_no = 0
            baseline_gain = None
            while active.size:
                transfer_no += 1
                penalty = TRANSFER_PENALTY if transfer_no > FREE_TRANSFERS else 0
                trial_squads = squads.take(active)
                gain, sell_codes, buy_codes = self._make_best_swap(
                    trial_squads, week_offset
                )
                accepted = gain > penalty
                if penalty:
                    if baseline_gain is None:
                        baseline_gain = self._free_gains(
                            squads.take(active), week_offset + 1
                        )
                    future_gain = self._free_gains(trial_squads, week_offset + 1)
                    accepted &= gain - penalty + future_gain > baseline_gain + _MIN_GAIN
                    baseline_gain = future_gain[accepted]
                active = active[accepted]
                trial_squads = trial_squads.take(accepted)
                squads.put(active, trial_squads)
                yield pa.table(
                    {
                        "squad_id": squad_ids[active],
                        "event": np.full(active.size, self.week + week_offset),
                        "transfer_no": np.full(active.size, transfer_no),
                        "sell_code": sell_codes[accepted],
                        "buy_code": buy_codes[accepted],
                        "expected_gain": gain[accepted],
                        "penalty": np.full(active.size, penalty),
                        "cost_after": trial_squads.now_cost.sum(axis=1),
                    }
                )

    def _free_gains(self, squads: _Players, start_offset: int) -> np.ndarray:
        """Simulate each squad's gain from its best free transfers from week `start_offset` on."""
        squads = _Players(*map(np.copy, squads))
        gains = np.zeros(len(squads.player_code))
        for week_offset in range(start_offset, self.horizon):
            for _ in range(FREE_TRANSFERS):
                gains += self._make_best_swap(squads, week_offset)[0]
        return gains

    def _make_best_swap(
        self, squads: _Players, week_offset: int
    ) -> tuple[np.ndarray, ...]:
        """Apply each squad's best improving transfer in place; return gains and sell/buy codes."""
        candidates = self._best_legal_offers(squads, week_offset)
        gains = self.offers.worth(week_offset)[candidates] - squads.worth(week_offset)
        best_idx = np.arange(len(gains)), gains.argmax(axis=1)
        has_gain = gains[best_idx] >= _MIN_GAIN
        sell_codes = squads.player_code[best_idx]
        buy_idx = candidates[best_idx]
        squads.put(
            tuple(idx[has_gain] for idx in best_idx),
            self.offers.take(buy_idx[has_gain]),
        )
        return (
            np.where(has_gain, gains[best_idx], 0.0),
            sell_codes,
            self.offers.player_code[buy_idx],
        )

    def _best_legal_offers(self, squads: _Players, week_offset: int) -> np.ndarray:
        """Return the index of each squad slot's first eligible shortlisted candidate, or 0."""
        spare_budget = np.maximum(
            self.budget - squads.now_cost.sum(axis=1, keepdims=True), 0
        )
        search_keys = self._rung(
            week_offset, squads.element_type, squads.now_cost + spare_budget
        )
        shortlist_idx = np.searchsorted(self.rungs, search_keys, "right") - 1
        has_shortlist = (shortlist_idx >= 0) & (
            self.rungs[shortlist_idx] >= self._rung(week_offset, squads.element_type, 0)
        )
        selected = np.zeros(shortlist_idx.shape, np.int64)
        squad_idx, slot_idx = np.nonzero(has_shortlist & (squads.element_type > 0))
        for candidates_at_rank in self.shortlists.T:
            if not squad_idx.size:
                break
            candidate_idx = candidates_at_rank[shortlist_idx[squad_idx, slot_idx]]
            code = self.offers.player_code[candidate_idx]
            club = self.offers.team_id[candidate_idx]
            same_club = squads.team_id[squad_idx] == club[:, None]
            club_count = same_club.sum(axis=1) - (
                squads.team_id[squad_idx, slot_idx] == club
            )
            is_owned = (
                same_club & (squads.player_code[squad_idx] == code[:, None])
            ).any(axis=1)
            resolved = (candidate_idx == 0) | (
                ~is_owned & (club_count < MAX_PLAYERS_PER_CLUB)
            )
            selected[squad_idx[resolved], slot_idx[resolved]] = candidate_idx[resolved]
            squad_idx = squad_idx[~resolved]
            slot_idx = slot_idx[~resolved]
        return selected
