"""Command-line interface with one subcommand per schedulable job, each running against a persistent warehouse.

Run it as ``python -m fareline``, or pass ``fareline/__main__.py`` to ``spark-submit``. The exit status is 1 if
a job's checks found violations, so that a scheduler marks the run as failed.
"""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fareline.plans.audits import findings
from fareline.plans.extracts import intervals, landing
from fareline.plans.ingest import csv_loads, lookups, paged_rides, products
from fareline.plans.ingest.csv_layouts import STRICT, TOLERANT
from fareline.plans.ingest.database import load_database
from fareline.plans.ingest.raw_tables import (
    filled_columns,
    load_raw_tables,
    reload_raw_table,
)
from fareline.plans.star.build import build_models, row_counts
from fareline.plans.star.from_files import build_from_csv
from fareline.quality.runs import CheckedRun, evaluated
from fareline.retrieval.store import DocumentStore
from fareline.session import build_session
from fareline.sources.jdbc import Database
from fareline.sources.paged_api import HttpPages
from fareline.streaming import jobs
from fareline.streaming.consumers import Consumer
from fareline.streaming.messages import FORMATS
from fareline.streaming.relays import publish_trips
from fareline.streaming.ride_log import RideLog
from fareline.streaming.topics import FolderTopic, StartPosition, open_topic
from fareline.warehouse import Warehouse

# A command returns the result to display, if any.
Command = Callable[[Warehouse, Namespace], DataFrame | CheckedRun | None]
ParserFactory = Callable[..., ArgumentParser]

_TAXI_SERVICES = ("yellow", "green")
_MAX_DISPLAY_ROWS = 50
_PROPERTIES_HELP = "a JSON file of JDBC properties, such as the password"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.command is _stream
        and options.database
        and options.job not in jobs.DATABASE_JOBS
    ):
        parser.error(f"{options.job} can only write to a warehouse")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("fareline").setLevel(logging.INFO)
    warehouse = Warehouse(
        spark or build_session(lasting_catalog=True),
        options.namespace,
        options.location,
    )

    result = options.command(warehouse, options)
    display_df = result.results if isinstance(result, CheckedRun) else result
    if display_df is not None:
        display_df.show(_MAX_DISPLAY_ROWS, truncate=False)
    return int(isinstance(result, CheckedRun) and not result.passed)


def _load_month(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Merge one month's CSV files into a service's trip table."""
    load_fn = (
        csv_loads.load_month_in_place if options.in_place else csv_loads.load_month
    )
    trips = load_fn(
        warehouse, options.folder, options.service, options.year, options.month
    )
    return row_counts({f"{options.service}_trips": trips})


def _backfill(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Backfill a range of months from CSV files and report line counts per file."""
    rules = STRICT if options.strict else TOLERANT
    counts = csv_loads.backfill_months(
        warehouse, options.folder, options.services, options.first, options.last, rules
    )
    return counts.orderBy("file_name")


def _convert(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Convert monthly CSV files to Parquet and overwrite each service's raw table."""
    tables = load_raw_tables(
        warehouse,
        options.folder,
        options.parquet_folder,
        options.services,
        options.years,
    )
    return filled_columns(warehouse.spark, tables)


def _reload(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Overwrite a table from a folder of Parquet files whose schemas may differ. Keep the old table on failure."""
    return row_counts(
        {options.table: reload_raw_table(warehouse, options.folder, options.table)}
    )


def _land(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Append the readable Parquet files for a range of months to the landing table and report each month's status."""
    months = landing.land_months(
        warehouse, options.folder, options.services, options.first, options.last
    )
    return months.orderBy(months["status"].desc(), "taxi_type", "file_month")


def _load_database(warehouse: Warehouse, options: Namespace) -> None:
    """Overwrite the trip and zone tables in a JDBC database."""
    load_database(
        _create_database(warehouse.spark, options), options.trips, options.zones
    )


def _load_api(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Overwrite the rides table with all records from the feeds of a paginated API."""
    source = HttpPages(warehouse.spark, dict(enumerate(options.urls, 1)))
    return row_counts({"rides": paged_rides.load_rides(warehouse, source)})


def _rank_brands(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Extract brands and prices from a product catalogue's JSON responses and overwrite the brand ranking."""
    documents = warehouse.spark.read.parquet(options.documents)
    return products.load_brand_prices(
        warehouse, documents, options.json_folder
    ).orderBy("price_rank")


def _check_freshness(warehouse: Warehouse, options: Namespace) -> CheckedRun:
    """Check the freshness of each raw table by its latest pickup time. Any error status fails the run."""
    raw_tables = {
        name: warehouse.table(name).read() for name in findings.PICKUP_COLUMNS
    }
    as_of = options.as_of or datetime.now()
    freshness = evaluated(
        findings.grade_source_freshness(
            raw_tables, as_of, options.warn_hours, options.error_hours
        )
    )
    failures = tuple(
        f"{row.source_name} is stale"
        for row in freshness.filter("status = 'error'").collect()
    )
    return CheckedRun(freshness, freshness, failures)


def _build(warehouse: Warehouse, options: Namespace) -> CheckedRun:
    """Build and test the star schema from the raw tables."""
    zones = lookups.read_zones(warehouse.spark, options.zones)
    payments = lookups.read_payments(warehouse.spark, options.payments)
    return build_models(
        warehouse, zones, payments, options.target, options.full_refresh
    )


def _build_from_csv(warehouse: Warehouse, options: Namespace) -> CheckedRun:
    """Load monthly CSV files into raw tables in the NAMESPACE_raw schema, then build and test all models."""
    raw = Warehouse(
        warehouse.spark,
        f"{options.namespace}_raw",
        options.location and f"{options.location}_raw",
    )
    return build_from_csv(
        warehouse,
        raw,
        options.folder,
        options.parquet_folder,
        options.zones,
        options.payments,
    )


def _report(warehouse: Warehouse, options: Namespace) -> CheckedRun:
    """Ingest an interval's Parquet files, stage the trips and overwrite those dates in the daily report."""
    payments = lookups.read_payments(warehouse.spark, options.payments)
    return intervals.run_interval(
        warehouse,
        options.folder,
        payments,
        options.start,
        options.end,
        options.services,
        options.full_refresh,
    )


def _check_report(warehouse: Warehouse, options: Namespace) -> CheckedRun:
    """Run the daily report's data quality checks on the stored tables."""
    return intervals.check_tables(warehouse, options.start, options.end)


def _publish(warehouse: Warehouse, options: Namespace) -> None:
    """Publish trips from Parquet files to a topic."""
    trips = warehouse.spark.read.parquet(options.trips)
    topic = open_topic(warehouse.spark, options.topic)
    publish_trips(
        trips,
        FORMATS[options.service],
        topic,
        warehouse.table(f"unsent_{options.service}_trips"),
    )


def _stream(warehouse: Warehouse, options: Namespace) -> None:
    """Run a streaming job until its topic is drained or, with --every, until it is stopped."""
    sink = _create_database(warehouse.spark, options) if options.database else warehouse
    jobs.JOBS[options.job](sink, _create_consumer(warehouse.spark, options)).wait()


def _stream_green_results(warehouse: Warehouse, options: Namespace) -> None:
    """Upsert the green topic's sessions, five-minute counts and hourly tips into database tables by primary key."""
    jobs.green_results(
        _create_database(warehouse.spark, options),
        _create_consumer(warehouse.spark, options),
    ).wait()


def _fill_gap(warehouse: Warehouse, options: Namespace) -> None:
    """Backfill the messages that the ride-log job missed between a stopped consumer and its replacement."""
    RideLog(warehouse).backfill(
        FolderTopic(warehouse.spark, options.topic), options.stopped, options.resumed
    )


def _close_windows(warehouse: Warehouse, options: Namespace) -> None:
    """Publish the windows that the stopped job final-windows still holds open, once its input has ended."""
    jobs.final_window_tables(warehouse).close_remaining()


def _embed(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Embed (doc_id, text) rows and overwrite the stored vectors."""
    return row_counts(
        {
            "vectors": DocumentStore(warehouse).replace(
                warehouse.spark.read.parquet(options.documents)
            )
        }
    )


def _ask(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Answer (item_id, text) questions from the embedded documents and write the results to the answers table."""
    questions, documents = (
        warehouse.spark.read.parquet(path)
        for path in (options.questions, options.documents)
    )
    return warehouse.store(
        "answers", DocumentStore(warehouse).answer(questions, documents)
    )


def _create_consumer(spark: SparkSession, options: Namespace) -> Consumer:
    start = StartPosition(options.start, options.start_time)
    return Consumer(
        open_topic(spark, options.topic),
        options.progress,
        start,
        options.every,
        options.state_partitions,
    )


def _create_database(spark: SparkSession, options: Namespace) -> Database:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    return Database(spark, options.database, properties)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("fareline", description="Spark jobs for taxi trip data.")
    parser.add_argument(
        "--namespace", default="taxi", help="the warehouse's schema in Spark's catalog"
    )
    parser.add_argument("--location", help="where a new warehouse keeps its files")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for add_group in (
        _add_load_commands,
        _add_model_commands,
        _add_stream_commands,
        _add_retrieval_commands,
    ):
        add_group(partial(_add_command, subparsers.add_parser))
    return parser


def _add_command(
    new_parser: ParserFactory, name: str, command: Command, **positionals: str
) -> ArgumentParser:
    """Register a subcommand. ``positionals`` maps each positional argument to its help text."""
    parser = new_parser(name, help=command.__doc__, description=command.__doc__)
    parser.set_defaults(command=command)
    for arg_name, help_text in positionals.items():
        parser.add_argument(arg_name, help=help_text)
    return parser


def _add_load_commands(add: ParserFactory) -> None:
    csv_folder_help = "the folder of monthly CSV files"

    load_month = add("load-month", _load_month, folder=csv_folder_help)
    load_month.add_argument("service", choices=_TAXI_SERVICES)
    load_month.add_argument("year", type=int)
    load_month.add_argument("month", type=int)
    load_month.add_argument(
        "--in-place",
        action="store_true",
        help="through an external table, with tolerant rules",
    )

    backfill = add(
        "backfill",
        _backfill,
        folder=csv_folder_help,
        first="a month as yyyy-MM",
        last="the last month",
    )
    backfill.add_argument(
        "--services", nargs="+", choices=_TAXI_SERVICES, default=_TAXI_SERVICES
    )
    backfill.add_argument(
        "--strict",
        action="store_true",
        help="under the rules of load-month without --in-place",
    )

    convert = add(
        "convert",
        _convert,
        folder=csv_folder_help,
        parquet_folder="where converted months are kept",
    )
    convert.add_argument("--services", nargs="+", default=(*_TAXI_SERVICES, "fhv"))
    convert.add_argument("--years", nargs="+", type=int, help="by default, all")

    add(
        "reload",
        _reload,
        folder="a flat folder of Parquet files",
        table="the table to replace",
    )
    land = add(
        "land",
        _land,
        folder="the folder of monthly Parquet files",
        first="a month as yyyy-MM",
        last="the last",
    )
    land.add_argument(
        "--services", nargs="+", choices=_TAXI_SERVICES, default=_TAXI_SERVICES
    )

    load_db = add(
        "load-database",
        _load_database,
        database="a JDBC address",
        trips="Parquet files",
        zones="a CSV file",
    )
    load_db.add_argument("--properties", type=Path, help=_PROPERTIES_HELP)

    add("load-api", _load_api).add_argument(
        "urls", nargs="+", help="each feed's address, with {page} for the number"
    )
    add(
        "rank-brands",
        _rank_brands,
        documents="Parquet files",
        json_folder="a new folder for the reduced products",
    )


def _add_model_commands(add: ParserFactory) -> None:
    payments_help = "the payment lookup, as CSV"
    date_args = {"start": "the first day", "end": "the day after the last"}

    freshness = add("check-freshness", _check_freshness)
    freshness.add_argument(
        "--as-of", help="a wall-clock time; by default, now on this machine's clock"
    )
    freshness.add_argument("--warn-hours", type=float, default=24)
    freshness.add_argument("--error-hours", type=float, default=48)

    build = add(
        "build", _build, zones="the zone lookup, as CSV", payments=payments_help
    )
    build.add_argument(
        "--target", default="prod", help="dev builds only a one-month sample"
    )
    build.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the fact instead of extending it",
    )

    folder_args = {
        "folder": "the folder of monthly CSV files",
        "parquet_folder": "where converted months are kept",
    }
    add(
        "build-from-csv",
        _build_from_csv,
        **folder_args,
        zones="the zone lookup, as CSV",
        payments=payments_help,
    )

    report = add(
        "report",
        _report,
        folder="the folder of monthly Parquet files",
        payments=payments_help,
        **date_args,
    )
    report.add_argument(
        "--services", nargs="+", choices=_TAXI_SERVICES, default=["yellow"]
    )
    report.add_argument(
        "--full-refresh", action="store_true", help="start all the job's tables afresh"
    )
    add("check-report", _check_report, **date_args)


def _add_stream_commands(add: ParserFactory) -> None:
    topic_help = "a folder, or kafka://SERVERS/NAME"
    add("publish", _publish, trips="Parquet files", topic=topic_help).add_argument(
        "service", choices=_TAXI_SERVICES
    )

    source_args = {
        "topic": topic_help,
        "progress": "a shared folder for this consumer's progress",
    }
    stream = add("stream", _stream, **source_args)
    stream.add_argument("job", choices=jobs.JOBS)
    stream.add_argument(
        "--database", help="a JDBC address to write to, in place of the warehouse"
    )
    for cmd in (
        stream,
        add(
            "stream-green-results",
            _stream_green_results,
            **source_args,
            database="a JDBC address",
        ),
    ):
        cmd.add_argument(
            "--every", help='keep polling at an interval such as "10 seconds"'
        )
        cmd.add_argument(
            "--start", choices=("earliest", "latest", "timestamp"), default="earliest"
        )
        cmd.add_argument("--start-time", help="in UTC, for --start timestamp")
        cmd.add_argument("--properties", type=Path, help=_PROPERTIES_HELP)
        cmd.add_argument(
            "--state-partitions",
            type=int,
            default=Consumer.state_partitions,
            help="the most that hold open windows",
        )
    add(
        "fill-gap",
        _fill_gap,
        topic="a folder",
        stopped="the old consumer's progress",
        resumed="the new one's",
    )
    add("close-windows", _close_windows)


def _add_retrieval_commands(add: ParserFactory) -> None:
    add("embed", _embed, documents="Parquet files")
    add(
        "ask",
        _ask,
        questions="Parquet files",
        documents="the Parquet files that were embedded",
    )
