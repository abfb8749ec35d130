"""Top transfer candidates at each price, precomputed to avoid cross joining squads and players.

To build the *shortlist* for a position and price, sort the players costing at most that price by
descending merit, then ascending cost and code. Keep at most `club_cap` per club and take the first
`depth`. Each squad member excludes at most one entry, either by being that entry or by counting
towards a club that has reached the cap. A shortlist longer than the squad therefore always contains
the best eligible candidate, so searching it gives the same result as a full search.
"""

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    col,
    desc,
    get,
    greatest,
    length,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from touchline.functions.nulls import all_not_null
from touchline.operators.joins import broadcast_if_small
from touchline.operators.ranking import top_n_per_group
from touchline.rules import MAX_PLAYERS_PER_CLUB, SQUAD_SIZE
from touchline.session import checkpointed

CANDIDATE_FIELDS = ("player_code", "team_id", "now_cost", "merit")


def get_candidates(players: DataFrame, merit: Column) -> DataFrame:
    """Return the players with a positive cost and a non-null position and `merit`."""
    return players.select(
        col("code").alias("player_code"),
        "element_type",
        "team_id",
        "now_cost",
        merit.alias("merit"),
    ).where(all_not_null("element_type", "merit") & (col("now_cost") > 0))


def build_shortlists_by_price(
    candidates: DataFrame,
    depth: int,
    club_cap: int = MAX_PLAYERS_PER_CLUB,
    group: Sequence[str] = ("element_type",),
    prices: DataFrame | None = None,
) -> DataFrame:
    """Build a `shortlist` for each distinct `price` in each group, plus any extra `prices`.

    Spark first prunes the candidates to the top `depth` per distinct cost. The remaining row count
    is bounded by the price grid rather than the number of players, and the rows are merged in a
    single pass in ascending price order.
    """
    order_by = [desc("merit"), "player_code"]
    fields = [name for name in candidates.columns if name not in group]
    if club_cap < depth:
        candidates = top_n_per_group(
            candidates, [*group, "now_cost", "team_id"], order_by, club_cap, "place"
        )
    top_by_price = top_n_per_group(
        candidates, [*group, "now_cost"], order_by, depth, "place"
    ).select(
        *group,
        col("now_cost").cast("bigint").alias("price"),
        struct(*fields).alias("offer")
    )
    if prices is not None:
        top_by_price = top_by_price.unionByName(prices, allowMissingColumns=True)

    def build_group_shortlists(table: pa.Table) -> pa.Table:
        shortlist, output_rows = [], []
        for _, price_rows in groupby(
            table.sort_by("price").to_pylist(), lambda row: row["price"]
        ):
            price_rows = list(price_rows)
            new_candidates = [row["offer"] for row in price_rows if row["offer"]]
            shortlist = _select_top_candidates(
                shortlist + new_candidates, depth, club_cap
            )
            output_rows.append({**price_rows[0], "shortlist": shortlist})
        *key_fields, candidate_field = table.schema
        return pa.Table.from_pylist(
            output_rows,
            pa.schema([*key_fields, ("shortlist", pa.list_(candidate_field.type))]),
        )

    *key_fields, candidate_field = top_by_price.schema
    schema = StructType(key_fields).add(
        "shortlist", ArrayType(candidate_field.dataType)
    )
    return top_by_price.groupBy(*group).applyInArrow(build_group_shortlists, schema)


def get_shortlist_depth(squad_size: Column) -> Column:
    """Return a depth that ensures exact results: the next power of two, to limit distinct depths."""
    return F.pow(2, length(F.bin(greatest(squad_size, lit(SQUAD_SIZE))))).cast("int")


def with_shortlists(
    requests: DataFrame, candidates: DataFrame, club_cap: int = MAX_PLAYERS_PER_CLUB
) -> DataFrame:
    """Add the `shortlist` for each request's `element_type`, maximum `price` (bigint) and `depth`.

    Shortlists are built separately per depth, so an oversized squad does not lengthen the others.
    """
    join_keys = ["element_type", "price", "depth"]
    prices = checkpointed(requests.select(*join_keys).distinct())
    counts_by_depth = dict(prices.groupBy("depth").count().collect())

    def build_for_depth(depth: int) -> DataFrame:
        requested_prices = prices.where(col("depth") == depth).drop("depth")
        depth_shortlists = build_shortlists_by_price(
            candidates, depth, club_cap, prices=requested_prices
        )
        return depth_shortlists.withColumn("depth", lit(depth))

    shortlists = reduce(
        DataFrame.union, map(build_for_depth, counts_by_depth or [1])
    ).join(prices, join_keys, "left_semi")
    max_entries = sum(depth * count for depth, count in counts_by_depth.items())
    return requests.join(
        broadcast_if_small(checkpointed(shortlists), max_entries), join_keys
    )


def find_best_eligible_candidate(
    squad: Column, outgoing_code: Column, shortlist: Column, club_cap: int
) -> Column:
    """Return the first `shortlist` entry eligible to replace player `outgoing_code` in `squad`."""

    def is_eligible(candidate: Column) -> Column:
        clubmates = F.filter(
            squad,
            lambda player: (player["team_id"] == candidate["team_id"])
            & (player["player_code"] != outgoing_code),
        )
        is_in_squad = array_contains(squad["player_code"], candidate["player_code"])
        return ~is_in_squad & (size(clubmates) < club_cap)

    # Unlike filter, aggregate with coalesce skips the check after the first eligible candidate.
    null_candidate = get(shortlist, -1)
    return aggregate(
        shortlist,
        null_candidate,
        lambda acc, candidate: coalesce(acc, when(is_eligible(candidate), candidate)),
    )


def _select_top_candidates(
    candidates: list[dict], depth: int, club_cap: int
) -> list[dict]:
    club_counts, selected = Counter(), []
    for candidate in sorted(
        candidates, key=lambda c: (-c["merit"], c["now_cost"], c["player_code"])
    ):
        club_counts[candidate["team_id"]] += 1
        if club_counts[candidate["team_id"]] <= club_cap:
            selected.append(candidate)
    return selected[:depth]
