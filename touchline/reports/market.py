"""Reports on transfer activity and player price changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc_nulls_first,
    first,
    inline,
    lag,
    lit,
    max_by,
    sort_array,
    struct,
)

from touchline.functions.display import position_color, position_label, format_thousands
from touchline.functions.nulls import all_not_null
from touchline.functions.numbers import difference, map_lookup, zero_if_null
from touchline.operators.ranking import first_ranks, top_n_per_group, with_rank
from touchline.reports.players import get_player_positions, with_club
from touchline.rules import BUDGET, SQUAD_QUOTAS


def net_transfers(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Return players of known clubs with season net transfers (in minus out) and display columns."""
    net = difference("transfers_in", "transfers_out")
    return with_club(players, teams).withColumns(
        {
            "net_transfers": net,
            "formatted_net_transfers": format_thousands(net),
            "player_type": position_label(col("element_type")),
            "cell_color": position_color(col("element_type")),
        }
    )


def compute_transfer_ranks(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Rank players within each position as in `transfer_leaders`, without the top-N limit."""
    null_sentinel = lit(2**32)  # Exceeds any net transfer value, so nulls rank first.
    scored = net_transfers(players, teams).select(
        "player_code",
        "element_type",
        "net_transfers",
        coalesce("net_transfers", null_sentinel).alias("score"),
    )
    return with_rank(scored, ["element_type"], "score", "group_rank").drop("score")


def transfer_leaders(
    players: DataFrame, teams: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top `count` players per position by net transfers, formatted for display.

    Ties are included. Null net transfers rank first so that missing data gets noticed.
    """
    leaders = net_transfers(players, teams).transform(
        first_ranks,
        ["element_type"],
        "net_transfers",
        count,
        "group_rank",
        desc_nulls_first,
    )
    return leaders.select(
        "player_code",
        "player_type",
        "first_name",
        "second_name",
        "short_name",
        "value_form",
        "value_season",
        "total_points",
        "now_cost",
        "net_transfers",
        "group_rank",
        "formatted_net_transfers",
        "cell_color",
    )


def build_starter_squad(
    players: DataFrame,
    teams: DataFrame,
    quotas: Mapping[int, int] = SQUAD_QUOTAS,
    budget: int = BUDGET,
) -> DataFrame:
    """Build a squad of each position's top players by net transfers and flag if it fits the budget.

    Neither the budget nor the per-club limit affects the selection.
    """
    tie_breakers = (
        "second_name",
        "first_name",
        "short_name",
        "now_cost",
        "player_code",
    )
    order_by = [desc_nulls_first("net_transfers"), *map(asc_nulls_last, tie_breakers)]
    candidates = net_transfers(players.where(col("element_type").isin(*quotas)), teams)
    player_struct = struct(
        "player_type",
        "pick",
        "player_code",
        "first_name",
        "second_name",
        "short_name",
        "now_cost",
        "net_transfers",
    )
    return (
        top_n_per_group(
            candidates, ["element_type"], order_by, max(quotas.values()), "pick"
        )
        .where(col("pick") <= map_lookup(col("element_type"), quotas))
        .agg(
            collect_list(player_struct).alias("squad"),
            F.sum(zero_if_null("now_cost")).alias("squad_cost"),
        )
        .select(
            inline(sort_array("squad")),
            "squad_cost",
            (col("squad_cost") <= budget).alias("within_budget"),
        )
    )


def get_weekly_transfer_leaders(
    histories: DataFrame, players: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top `count` players by net transfers per position and week, with prior-week rank."""
    weekly_transfers = (
        histories.where(all_not_null("event", "transfers_balance"))
        .groupBy("player_code", "event")
        .agg(F.max("transfers_balance").alias("net_transfers"))
        .join(
            get_player_positions(players).where(all_not_null("element_type")),
            "player_code",
        )
    )
    ranked = with_rank(
        weekly_transfers, ["event", "element_type"], "net_transfers", "group_rank"
    )
    previous_week_window = (
        Window.partitionBy("player_code").orderBy("event").rangeBetween(-1, -1)
    )
    return ranked.select(
        "event",
        "player_code",
        "element_type",
        "net_transfers",
        "group_rank",
        F.max("group_rank").over(previous_week_window).alias("previous_rank"),
    ).where(col("group_rank") <= count)


def find_price_changes(histories: DataFrame) -> DataFrame:
    """Find player price changes between gameweeks, with the net transfers preceding each change."""
    weekly_prices = (
        histories.where(all_not_null("event", "price"))
        .groupBy("player_code", "event")
        .agg(
            max_by("price", "fixture_code").alias("new_price"),
            max_by("transfers_balance", "fixture_code").alias("balance"),
        )
    )
    player_window = Window.partitionBy("player_code").orderBy("event")
    opening_price = first("new_price").over(player_window).cast("bigint")
    return weekly_prices.select(
        "player_code",
        "event",
        lag("event").over(player_window).alias("previous_event"),
        lag("new_price").over(player_window).alias("old_price"),
        "new_price",
        lag("balance").over(player_window).alias("previous_balance"),
        (col("new_price") - opening_price).alias("change_since_start"),
    ).where(col("old_price") != col("new_price"))
