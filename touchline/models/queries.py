"""Entry points that run the models on a dataset folder. Artifacts go to shared scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from touchline.models import appearances, goals, prices, ratings, recommend, styles
from touchline.session import scratch_folder
from touchline.sources.dataset import Dataset
from touchline.sources.versioned import VersionedTable


def club_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each club from its results, adjusted for opponent strength."""
    return ratings.compute_club_ratings(Dataset(spark, data_dir).fixtures)


def opponent_adjusted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's points per full game, adjusted for opponent strength."""
    return ratings.compute_opponent_adjusted_points(Dataset(spark, data_dir).histories)


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five like-for-like replacements for each regular player."""
    return styles.similar_players(Dataset(spark, data_dir).players)


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each regular player to one of six playing style clusters."""
    return styles.cluster_player_styles(
        Dataset(spark, data_dir).players, scratch_folder(spark, "centres")
    )


def expected_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual points for each recent match row."""
    data = Dataset(spark, data_dir)
    folder = scratch_folder(spark, "points-model")
    return appearances.expected_points(
        data.histories, data.fixtures, data.players, folder
    )


def playing_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted full-game probability and the outcome for each recent match row."""
    data = Dataset(spark, data_dir)
    folder = scratch_folder(spark, "playing-time-model")
    return appearances.playing_time(data.histories, data.fixtures, data.players, folder)


def price_rise_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted price rise probability and outcome per player and recent gameweek."""
    folder = scratch_folder(spark, "price-model")
    return prices.predict_price_rises(Dataset(spark, data_dir).histories, folder)


def match_goals_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected home and away goals for each recent and upcoming fixture."""
    data = Dataset(spark, data_dir)
    return goals.predict_match_goals(
        data.fixtures, data.teams, scratch_folder(spark, "goals-model")
    )


def recommend_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each manager's top ten player recommendations to a table and return its contents."""
    table = VersionedTable(spark, scratch_folder(spark, "recommendations"))
    table.replace(recommend.recommend_players(Dataset(spark, data_dir).picks))
    return table.read()
