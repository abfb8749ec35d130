"""Queries for squad scoring, ownership, advice and estimates over a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.dataset import Dataset
from touchline.squads import advice, estimates, optimizer, ownership, planner, scoring


def squad_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each weekly squad against the budget and club cap."""
    data = Dataset(spark, data_dir)
    return scoring.check_squad_constraints(data.picks, data.players)


def squad_gameweek_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each squad's starting eleven and bench points per gameweek."""
    data = Dataset(spark, data_dir)
    return scoring.compute_gameweek_points(data.picks, data.histories)


def squad_transfer_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's transfers per gameweek and the penalty points for extra transfers."""
    return scoring.compute_transfer_penalties(Dataset(spark, data_dir).picks)


def manager_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all managers after each gameweek."""
    data = Dataset(spark, data_dir)
    return scoring.build_leaderboard(data.picks, data.histories)


def player_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each picked player's owner count and rank within their position per gameweek."""
    data = Dataset(spark, data_dir)
    return ownership.compute_player_ownership(data.picks, data.players)


def co_owned_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player pairs that managers frequently own together."""
    return ownership.find_co_owned_pairs(Dataset(spark, data_dir).picks)


def squad_fixture_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each squad's fixture difficulty over the next five gameweeks."""
    data = Dataset(spark, data_dir)
    return ownership.compute_squad_fixture_outlook(
        data.picks, data.players, data.fixtures
    )


def cheaper_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three cheaper alternatives per player with at least as many points."""
    return advice.find_cheaper_alternatives(Dataset(spark, data_dir).players)


def best_free_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single transfer with the largest form gain for each manager."""
    data = Dataset(spark, data_dir)
    return advice.best_free_transfer(data.picks, data.players)


def trim_squads_to_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the swap count, cost and points impact of trimming each over-budget squad."""
    data = Dataset(spark, data_dir)
    return advice.trim_to_budget(data.picks, data.players)


def best_budget_squad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid squad with the most season points."""
    return optimizer.find_best_budget_squad(Dataset(spark, data_dir).players)


def multi_week_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each manager's transfers for the next five gameweeks, with gains and penalties."""
    data = Dataset(spark, data_dir)
    projections = planner.compute_projected_points(
        data.players, data.histories, data.fixtures
    )
    return planner.plan_transfers(data.picks, projections)


def approx_manager_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct managers in the full pick history per player, per club and overall."""
    data = Dataset(spark, data_dir)
    return estimates.estimate_manager_reach(data.picks, data.players)


def approx_player_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of points, price and ownership per position and gameweek."""
    data = Dataset(spark, data_dir)
    return estimates.estimate_player_percentiles(data.histories, data.players)


def approx_most_picked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently picked players in each gameweek."""
    return estimates.estimate_most_picked(Dataset(spark, data_dir).picks)


def approx_rank_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the gameweek scores needed to rank in the top 1, 10 and 50 percent."""
    data = Dataset(spark, data_dir)
    return estimates.estimate_rank_cutoffs(data.picks, data.histories)
