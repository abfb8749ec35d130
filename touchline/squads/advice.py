"""Exact single-transfer advice: cheaper alternatives, best free transfer and budget trimming."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from touchline.functions.nulls import all_not_null
from touchline.functions.numbers import difference
from touchline.rules import BUDGET, MAX_PLAYERS_PER_CLUB
from touchline.session import checkpointed
from touchline.squads.picks import get_current_holdings
from touchline.squads.shortlists import (
    CANDIDATE_FIELDS,
    find_best_eligible_candidate,
    get_shortlist_depth,
    get_candidates,
    with_shortlists,
)


def find_cheaper_alternatives(players: DataFrame, count: int = 3) -> DataFrame:
    """Return each player's top `count` cheaper, same-position alternatives with no fewer points."""
    candidates = get_candidates(players, col("total_points"))
    price_limits = candidates.withColumn("price", col("now_cost").cast("bigint") - 1)
    return (
        with_shortlists(
            price_limits.withColumn("depth", lit(count)), candidates, club_cap=count
        )
        .select("*", posexplode("shortlist").alias("index", "offer"))
        .where(col("offer.merit") >= col("merit"))
        .select(
            "player_code",
            (col("index") + 1).alias("choice"),
            col("offer.player_code").alias("alternative_code"),
            difference("now_cost", "offer.now_cost").alias("saving"),
            difference("offer.merit", "merit").alias("extra_points"),
        )
    )


def best_free_transfer(
    picks: DataFrame,
    players: DataFrame,
    budget: int = BUDGET,
    club_cap: int = MAX_PLAYERS_PER_CLUB,
) -> DataFrame:
    """Return each current squad's valid same-position transfer with the largest form gain, if any.

    Ties are broken by lowest resulting squad cost, then by lowest player codes.
    """
    player_details = players.selectExpr(
        "code AS player_code", "element_type", "team_id", "now_cost", "form AS merit"
    )
    squad_window = Window.partitionBy("squad_id")
    members = checkpointed(
        get_current_holdings(picks)
        .join(player_details, "player_code")
        .withColumn("squad_cost", F.sum("now_cost").over(squad_window))
        .withColumn("dearest", F.max("now_cost").over(squad_window))
        .where(col("squad_cost") - col("dearest") < budget)
        .withColumn(
            "squad", collect_list(struct("player_code", "team_id")).over(squad_window)
        )
        .withColumn("depth", get_shortlist_depth(size("squad")))
    )
    cost_after_sale = col("squad_cost") - col("now_cost")
    sellable = members.where(
        all_not_null("element_type", "merit", "team_id") & (col("now_cost") > 0)
    ).withColumn("price", budget - cost_after_sale)
    candidates = get_candidates(players, col("form")).where(all_not_null("team_id"))

    replacement = find_best_eligible_candidate(
        col("squad"), col("player_code"), col("shortlist"), club_cap
    )
    transfer = struct(
        (col("merit") - col("buy.merit")).alias("loss"),
        (cost_after_sale + col("buy.now_cost")).alias("cost_after"),
        col("player_code").alias("sell_code"),
        col("buy.player_code").alias("buy_code"),
    )
    return (
        with_shortlists(sellable.where(col("price") > 0), candidates, club_cap)
        .withColumn("buy", replacement)
        .groupBy("squad_id")
        .agg(F.min(when(col("buy.merit") > col("merit"), transfer)).alias("best"))
        .where(all_not_null("best"))
        .select(
            "squad_id",
            "best.sell_code",
            "best.buy_code",
            (-col("best.loss")).cast("double").alias("gain"),
            "best.cost_after",
        )
    )


def trim_to_budget(
    picks: DataFrame,
    players: DataFrame,
    budget: int = BUDGET,
    club_cap: int = MAX_PLAYERS_PER_CLUB,
    min_saving: int = 10,
) -> DataFrame:
    """Reduce each over-budget squad's cost by greedily replacing players, most expensive first.

    Each player is replaced by the highest-scoring eligible candidate in the same position who is
    at least `min_saving` cheaper, or kept if there is none. Stops once the squad is within budget.
    """
    if min_saving < 1:
        raise ValueError("A switch must save something.")
    candidates = get_candidates(players, col("total_points")).where(
        all_not_null("team_id")
    )
    squad_window = Window.partitionBy("squad_id")
    members = checkpointed(
        get_current_holdings(picks)
        .join(candidates, "player_code")
        .withColumn("squad_cost", F.sum("now_cost").over(squad_window))
        .withColumn("squad_size", F.count("*").over(squad_window).cast("int"))
        .where(col("squad_cost") > budget)
        .withColumn("depth", get_shortlist_depth(col("squad_size")))
        .withColumn("price", col("now_cost").cast("bigint") - min_saving)
    )

    def replace_if_over_budget(squad: Column, outgoing: Column) -> Column:
        sell_code = outgoing["player_code"]
        replacement = find_best_eligible_candidate(
            squad, sell_code, outgoing["shortlist"], club_cap
        )
        updated_squad = transform(
            squad,
            lambda p: coalesce(when(p["player_code"] == sell_code, replacement), p),
        )
        return when(
            _sum_squad_field(squad, "now_cost") > budget, updated_squad
        ).otherwise(squad)

    member_by_cost_desc = struct(
        (-col("now_cost")).alias("order"), "player_code", "shortlist"
    )
    before, after = col("before"), col("after")
    return (
        with_shortlists(members, candidates, club_cap)
        .withColumn("shortlist", F.slice("shortlist", 1, col("squad_size") + 1))
        .groupBy("squad_id")
        .agg(
            collect_list(struct(*CANDIDATE_FIELDS)).alias("before"),
            sort_array(collect_list(member_by_cost_desc)).alias("turns"),
        )
        .withColumn("after", aggregate("turns", before, replace_if_over_budget))
        .select(
            "squad_id",
            size(array_except(after["player_code"], before["player_code"])).alias(
                "swaps"
            ),
            _sum_squad_field(before, "now_cost").alias("cost_before"),
            _sum_squad_field(after, "now_cost").alias("cost_after"),
            _sum_squad_field(before, "merit").alias("points_before"),
            _sum_squad_field(after, "merit").alias("points_after"),
            (_sum_squad_field(after, "now_cost") <= budget).alias("within_budget"),
        )
    )


def _sum_squad_field(squad: Column, field: str) -> Column:
    return aggregate(squad[field], lit(0).cast("bigint"), lambda acc, x: acc + x)
