"""Entry points that run reports on a dataset directory. Configurable reports take `settings`."""

from pyspark.sql import DataFrame, SparkSession

from touchline.reports import fixtures, form, market, minutes, results, value
from touchline.reports.settings import ReportSettings
from touchline.sources.dataset import Dataset


def value_for_money(
    spark: SparkSession, data_dir: str, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Return season and recent points per game per unit of cost for the followed clubs."""
    data = Dataset(spark, data_dir)
    return value.value_for_money(
        data.players, data.histories, data.teams, *settings.scorers
    )


def form_vs_season(
    spark: SparkSession, data_dir: str, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Return recent points, season points and cost for the followed clubs."""
    data = Dataset(spark, data_dir)
    return value.form_vs_season(
        data.players, data.histories, data.teams, *settings.scorers
    )


def value_quadrants(
    spark: SparkSession, data_dir: str, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Classify each player as a bargain, rising, fading or poor value."""
    data = Dataset(spark, data_dir)
    return value.assign_value_quadrants(
        data.players, data.histories, settings.since, settings.min_points
    )


def value_correlation(
    spark: SparkSession, data_dir: str, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Return the correlation between season value and recent value for each position."""
    data = Dataset(spark, data_dir)
    return value.compute_value_correlation(
        data.players, data.histories, settings.since, settings.min_points
    )


def shortlist_player_picks(
    spark: SparkSession, data_dir: str, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Return the top three in-form regular players of each club with easy upcoming fixtures."""
    data = Dataset(spark, data_dir)
    shortlists = fixtures.select_easiest_clubs(
        fixture_outlook(spark, data_dir, settings)
    )
    return value.select_shortlist_picks(
        shortlists, data.players, data.histories, since=settings.since
    )


def minutes_by_week(
    spark: SparkSession, data_dir: str, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Return minutes per gameweek for the players on the watchlists."""
    data = Dataset(spark, data_dir)
    return minutes.minutes_by_week(
        data.players, data.histories, data.teams, settings.watchlists
    )


def minutes_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's playing-time consistency and recent trend in minutes."""
    return minutes.compute_minutes_consistency(Dataset(spark, data_dir).histories)


def fixture_outlook(
    spark: SparkSession, data_dir: str, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Return each club's planning-week difficulty and its means over three and five playing weeks."""
    data = Dataset(spark, data_dir)
    return fixtures.fixture_outlook(data.fixtures, data.teams, settings.week)


def easiest_fixtures(
    spark: SparkSession, data_dir: str, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Return the lowest-difficulty clubs per horizon (ten by default), with heatmap colours."""
    return fixtures.easiest_fixtures(
        fixture_outlook(spark, data_dir, settings), settings.leaders
    )


def club_shortlist(
    spark: SparkSession, data_dir: str, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Return shortlists of the five lowest-difficulty clubs per horizon, plus their intersections."""
    return fixtures.build_club_shortlist(fixture_outlook(spark, data_dir, settings))


def difficulty_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's difficulty for every playing week and the four that follow."""
    return fixtures.compute_difficulty_lookahead(Dataset(spark, data_dir).fixtures)


def blank_and_double_gameweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gameweeks in which a club has no match or more than one."""
    data = Dataset(spark, data_dir)
    return fixtures.find_blank_and_double_gameweeks(data.fixtures, data.teams)


def club_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's results and recent form."""
    data = Dataset(spark, data_dir)
    return results.compute_club_results(data.fixtures, data.teams)


def transfer_leaders(
    spark: SparkSession, data_dir: str, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Return the top players by net transfers per position (ten by default)."""
    data = Dataset(spark, data_dir)
    return market.transfer_leaders(data.players, data.teams, settings.leaders)


def starter_squad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a starter squad selected by net transfers, and whether it fits the budget."""
    data = Dataset(spark, data_dir)
    return market.build_starter_squad(data.players, data.teams)


def weekly_transfer_leaders(
    spark: SparkSession, data_dir: str, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Return the top players by net transfers per position and gameweek (ten by default)."""
    data = Dataset(spark, data_dir)
    return market.get_weekly_transfer_leaders(
        data.histories, data.players, settings.leaders
    )


def price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player price change with the net transfers that preceded it."""
    return market.find_price_changes(Dataset(spark, data_dir).histories)


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's rolling five-week form as of each gameweek."""
    return form.compute_rolling_form(Dataset(spark, data_dir).histories)


def team_of_the_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring eleven of each gameweek."""
    data = Dataset(spark, data_dir)
    return form.select_team_of_the_week(data.histories, data.players)


def player_club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's continuous spells at a club, derived from their fixtures."""
    data = Dataset(spark, data_dir)
    return form.compute_club_spells(data.histories, data.fixtures)


def points_by_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points per appearance by fixture difficulty, position and venue."""
    data = Dataset(spark, data_dir)
    return form.compute_points_by_difficulty(
        data.histories, data.fixtures, data.players
    )


def points_conceded_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clubs by the points they concede per match to each position."""
    data = Dataset(spark, data_dir)
    return form.compute_points_conceded(data.histories, data.fixtures, data.players)
