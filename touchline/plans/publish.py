"""Publish the standard reports to folders for charts to read."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from touchline.plans.refresh import refresh
from touchline.reports.fixtures import easiest_fixtures, fixture_outlook
from touchline.reports.market import transfer_leaders
from touchline.reports.minutes import minutes_by_week
from touchline.reports.settings import ReportSettings
from touchline.reports.value import form_vs_season, value_for_money
from touchline.session import run_concurrently
from touchline.sources.dataset import Dataset, TableSource
from touchline.sources.store import Store
from touchline.sources.versioned import VersionedTable

Reports = dict[str, DataFrame]


def build_standard_reports(
    tables: TableSource, settings: ReportSettings = ReportSettings()
) -> Reports:
    """Build the six standard reports, keyed by name, from a single snapshot of each table."""
    players = tables.players
    histories = tables.histories
    teams = tables.teams
    outlook = fixture_outlook(tables.fixtures, teams, settings.week)
    return {
        "value_for_money": value_for_money(
            players, histories, teams, *settings.scorers
        ),
        "form_vs_season": form_vs_season(players, histories, teams, *settings.scorers),
        "minutes_by_week": minutes_by_week(
            players, histories, teams, settings.watchlists
        ),
        "fixture_outlook": outlook,
        "easiest_fixtures": easiest_fixtures(outlook, settings.leaders),
        "transfer_leaders": transfer_leaders(players, teams, settings.leaders),
    }


def publish(
    tables: TableSource, folder: str, settings: ReportSettings = ReportSettings()
) -> Reports:
    """Write each standard report to its own folder under `folder`, and read them back.

    Each report is replaced atomically: readers see the old rows or the new ones, never a mix.
    """
    reports = build_standard_reports(tables, settings)

    def write_report(name: str) -> DataFrame:
        VersionedTable(tables.spark, f"{folder}/{name}").replace(reports[name])
        return read_report(tables.spark, folder, name)

    return dict(zip(reports, run_concurrently(tables.spark, write_report, reports)))


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest published version of a report."""
    return VersionedTable(spark, f"{folder}/{name}").read()


def count_report_rows(reports: Reports) -> DataFrame:
    """Return one row per `report`, with its `row_count`."""
    counts = [
        df.agg(lit(name).alias("report"), count("*").alias("row_count"))
        for name, df in reports.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def refresh_and_publish(
    landing: Dataset,
    store: Store,
    folder: str,
    settings: ReportSettings = ReportSettings(),
    run_id: str | None = None,
) -> Reports:
    """Load the landed responses, then publish the reports only if all loads complete."""
    refresh(landing, store, run_id)
    return publish(store, folder, settings)
