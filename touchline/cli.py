"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from touchline.catalog import named_queries
from touchline.feeds.payloads import FEEDS, PLAYER_FEED, Feed
from touchline.feeds.rows import LEGACY_PLAYER_FEED
from touchline.plans.publish import publish, count_report_rows
from touchline.plans.refresh import BACKFILLED_FEEDS, backfill, refresh
from touchline.reports.settings import ReportSettings
from touchline.schemas import STORED_TABLES
from touchline.session import build_session
from touchline.sources.database import import_tables
from touchline.sources.dataset import Dataset
from touchline.sources.fetch import Fetcher, summarise_responses
from touchline.sources.store import Store, run_sql
from touchline.sources.transport import HttpTransport
from touchline.streaming.alerts import PlayerAlerts
from touchline.streaming.health import FeedHealth
from touchline.streaming.ownership import LiveOwnership
from touchline.streaming.refresh import start_refresh
from touchline.streaming.runner import StreamRunner

Arguments = argparse.Namespace

_FEEDS_BY_TABLE = {feed.table.name: feed for feed in FEEDS}
_MONITORS = {"alerts": PlayerAlerts, "health": FeedHealth, "ownership": LiveOwnership}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result to `--output` or show its first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result = args.job(spark, args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _create_tables(spark: SparkSession, args: Arguments) -> DataFrame:
    """Create the four stored tables unless they exist."""
    store = Store(spark, args.store)
    store.create_tables(Dataset(spark, args.copy_from) if args.copy_from else None)
    return store.describe()


def _import_database(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the four tables from a relational database into the store."""
    store = Store(spark, args.store)
    import_tables(store, args.url, args.columns, args.connections, args.options)
    return store.describe()


def _fetch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fetch one document type and write the responses to the landing directory."""
    transport = HttpTransport(args.url_template, args.connections)
    fetcher = Fetcher(
        transport, Dataset(spark, args.landing), args.run_id, args.instalment
    )
    fetch_kwargs = {"endpoint": args.endpoint} if args.endpoint else {}
    if args.documents == "histories":
        responses = fetcher.histories(Store(spark, args.store).players, **fetch_kwargs)
    else:
        leagues = spark.createDataFrame(
            [(league,) for league in args.leagues], "league_id bigint"
        )
        fetch = fetcher.snapshots if args.documents == "snapshots" else fetcher.fixtures
        responses = fetch(leagues, **fetch_kwargs)
    return summarise_responses(responses).groupBy("http_status", "ok").count()


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the landed responses into the stored tables."""
    landing = Dataset(spark, args.landing)
    store = Store(spark, args.store)
    feeds = [_resolve_feed(table, args) for table in args.tables]
    return refresh(landing, store, args.run_id, feeds).summary()


def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replay the responses that were fetched in a range of UTC days."""
    landing = Dataset(spark, args.landing)
    store = Store(spark, args.store)
    feeds = [_resolve_feed(table, args) for table in args.tables]
    return backfill(landing, store, args.first, args.last, args.run_id, feeds).summary()


def _publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the standard reports from the stored tables."""
    settings = ReportSettings.from_mapping(args.settings)
    return count_report_rows(publish(Store(spark, args.store), args.reports, settings))


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stream newly landed responses into one stored table."""
    store = Store(spark, args.store)
    feed = _resolve_feed(args.table, args)
    start_refresh(_create_runner(spark, args), store, feed).awaitTermination()
    return store.rejected_pulls(feed.table)


def _monitor(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the streaming monitor for player alerts, feed health or live ownership."""
    monitor = _MONITORS[args.subject](spark, args.folder)
    monitor.start(_create_runner(spark, args)).awaitTermination()
    return monitor.read()


def _list_superseded(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the directories of superseded table versions that can be deleted."""
    store = Store(spark, args.store)
    getters = store.table, store.rejection_log, store.applied_responses
    tables = [getter(table) for getter in getters for table in STORED_TABLES]
    paths = [
        (version.path,) for table in tables for version in table.superseded(args.keep)
    ]
    return spark.createDataFrame(paths, "path string")


def _run_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL over the four stored tables."""
    return run_sql(Store(spark, args.store), args.text, args.parameters)


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over a directory of tables."""
    query = named_queries()[args.name]
    if args.settings is None:
        return query(spark, args.data)
    if "settings" not in inspect.signature(query).parameters:
        raise SystemExit(f"The query {args.name} takes no settings.")
    return query(spark, args.data, ReportSettings.from_mapping(args.settings))


def _resolve_feed(table_name: str, args: Arguments) -> Feed:
    feed = _FEEDS_BY_TABLE[table_name]
    return LEGACY_PLAYER_FEED if feed is PLAYER_FEED and args.swap_transfers else feed


def _create_runner(spark: SparkSession, args: Arguments) -> StreamRunner:
    landing = Dataset(spark, args.landing)
    return StreamRunner(landing, args.checkpoint, args.interval, args.files_per_batch)


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    output, store, landing, mapping, stream = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    output.add_argument("--output", help="write the result to this new Parquet folder")
    output.add_argument(
        "--show", type=int, default=50, help="rows to show without --output"
    )
    store.add_argument("--store", required=True, help="folder of the stored tables")
    landing.add_argument(
        "--landing", required=True, help="folder of landed responses and picks"
    )
    mapping.add_argument(
        "--swap-transfers",
        action="store_true",
        help="map transfer fields as the older loader did",
    )
    stream.add_argument(
        "--checkpoint", required=True, help="shared folder for the job's progress"
    )
    stream.add_argument(
        "--interval", help="run on, a batch per interval, instead of catching up"
    )
    stream.add_argument("--files-per-batch", type=int)

    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[*parents, output]
        )
        subparser.set_defaults(job=handler)
        return subparser

    job = add_command("create-tables", _create_tables, store)
    job.add_argument(
        "--copy-from", help="folder of <table>.parquet to fill new tables from"
    )

    job = add_command("import-database", _import_database, store)
    job.add_argument("url", help="JDBC URL")
    job.add_argument(
        "--options", type=_read_json, help="JSON file of JDBC options, such as user"
    )
    job.add_argument(
        "--columns", type=json.loads, help="JSON object of column lists by table"
    )
    job.add_argument("--connections", type=int, default=8)

    job = add_command("fetch", _fetch, landing, store)
    job.add_argument("documents", choices=("snapshots", "fixtures", "histories"))
    job.add_argument(
        "--url-template", required=True, help="with {endpoint} and maybe {league_id}"
    )
    job.add_argument("--endpoint", help="the document's path, with %%d for its key")
    job.add_argument(
        "--run-id", required=True, help="repeat it to resume a stopped run"
    )
    job.add_argument("--leagues", type=int, nargs="+", default=[1])
    job.add_argument("--connections", type=int, default=16)
    job.add_argument(
        "--instalment",
        type=int,
        default=Fetcher.requests_per_instalment,
        help="about how many answers to land at a time; a stop loses no more",
    )

    job = add_command("refresh", _refresh, landing, store, mapping)
    job.add_argument(
        "--tables", nargs="+", choices=_FEEDS_BY_TABLE, default=list(_FEEDS_BY_TABLE)
    )
    job.add_argument("--run-id", help="repeat it to resume a stopped run")

    job = add_command("backfill", _backfill, landing, store, mapping)
    job.add_argument("first", type=date.fromisoformat)
    job.add_argument("last", type=date.fromisoformat)
    backfill_tables = [feed.table.name for feed in BACKFILLED_FEEDS]
    job.add_argument(
        "--tables", nargs="+", choices=_FEEDS_BY_TABLE, default=backfill_tables
    )
    job.add_argument("--run-id", help="repeat it to resume a stopped run")

    job = add_command("publish", _publish, store)
    job.add_argument("--reports", required=True, help="folder to publish to")
    job.add_argument(
        "--settings", type=_read_json, default={}, help="JSON file of report settings"
    )

    job = add_command("stream", _stream, landing, store, mapping, stream)
    job.add_argument("table", choices=_FEEDS_BY_TABLE)

    job = add_command("monitor", _monitor, landing, stream)
    job.add_argument("subject", choices=_MONITORS)
    job.add_argument("--folder", required=True, help="folder of the monitor's tables")

    job = add_command("superseded", _list_superseded, store)
    job.add_argument(
        "--keep", type=int, default=10, help="recent states to keep readable"
    )

    job = add_command("sql", _run_sql, store)
    job.add_argument("text")
    job.add_argument(
        "--parameters", type=json.loads, help="JSON object of :name values"
    )

    job = add_command("query", _run_query)
    job.add_argument("name", choices=sorted(named_queries()), metavar="name")
    job.add_argument(
        "--data", required=True, help="folder of stored tables or of <table>.parquet"
    )
    job.add_argument("--settings", type=_read_json, help="JSON file of report settings")
    return parser
