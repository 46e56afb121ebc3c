"""Scheduled interval job: land the source files, stage deduplicated trips, and refresh the daily report."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from fareline.concurrency import run_concurrently
from fareline.functions.times import DateTimeLike, as_datetime, date_of, in_interval
from fareline.operators.dedup import keep_latest
from fareline.operators.joins import join_lookup
from fareline.operators.unions import union_all
from fareline.plans.extracts.landing import BY_PICKUP_MONTH, land_months, landing_table
from fareline.plans.ingest.lookups import payment_checks
from fareline.quality.checks import Check, CustomSql, non_negative, not_null
from fareline.quality.runs import CheckedRun, check_stored, record_run
from fareline.warehouse import DatePartition, Table, Warehouse
from fareline.warehouse.merges import replace_interval

PAYMENTS_TABLE = "payment_lookup"
STAGED_TABLE = "staged_trips"
REPORT_TABLE = "trips_report"

# The deduplication key excludes the service: a trip extracted under both services is still one trip.
EXTRACT_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "fare_amount",
)

_STAGED_COLUMN_RENAMES = {
    "pu_location_id": "pickup_location_id",
    "do_location_id": "dropoff_location_id",
}
_STAGED_COLUMNS = """
    pickup_datetime dropoff_datetime taxi_type vendor_id ratecode_id store_and_fwd_flag pickup_location_id
    dropoff_location_id passenger_count trip_distance fare_amount extra mta_tax tip_amount tolls_amount
    improvement_surcharge total_amount payment_type payment_type_name congestion_surcharge extracted_at""".split()

# Trips with a null pickup time can only be assigned to the interval by their dropoff time.
_NULL_PICKUP_COUNT_SQL = """
    SELECT count_if(pickup_datetime IS NULL) FROM {table}
    WHERE dropoff_datetime >= CAST(:start AS TIMESTAMP_NTZ) AND dropoff_datetime < CAST(:end AS TIMESTAMP_NTZ)"""


def staged_table(warehouse: Warehouse) -> Table:
    """Return the staging table, which holds the latest extraction of each trip."""
    return warehouse.table(STAGED_TABLE, BY_PICKUP_MONTH)


def report_table(warehouse: Warehouse) -> Table:
    """Return the daily report table, partitioned by month."""
    return warehouse.table(
        REPORT_TABLE, DatePartition("trip_month", "trip_date", "month")
    )


def get_latest_extractions(landed_df: DataFrame, payments: DataFrame) -> DataFrame:
    """Deduplicate trips to their latest extraction and join the payment type name."""
    # Rate codes land as strings. Compare them numerically first so ties break as they would in the source files.
    columns = list(landed_df.columns)
    columns.insert(
        columns.index("ratecode_id"),
        col("ratecode_id").try_cast("bigint").alias("_code"),
    )
    latest_df = keep_latest(landed_df.select(*columns), EXTRACT_KEY, "extracted_at")
    enriched_df = join_lookup(
        latest_df,
        payments.withColumnRenamed("payment_type_id", "payment_type"),
        "payment_type",
    )
    return enriched_df.withColumnsRenamed(_STAGED_COLUMN_RENAMES).select(
        _STAGED_COLUMNS
    )


def aggregate_daily_totals(staged_df: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue, tips and average distance by day, service and payment type."""
    return staged_df.groupBy(
        date_of(col("pickup_datetime")).alias("trip_date"),
        "taxi_type",
        coalesce("payment_type_name", lit("unknown")).alias("payment_type_name"),
    ).agg(
        count("*").alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("tip_amount").alias("total_tips"),
        avg("trip_distance").alias("avg_trip_distance"),
    )


def stage_interval(
    warehouse: Warehouse,
    landed_df: DataFrame,
    payments: DataFrame,
    start: DateTimeLike,
    end: DateTimeLike,
    full_refresh: bool = False,
) -> DataFrame:
    """Overwrite the staged trips with a pickup time in ``[start, end)`` and return the staging table."""
    staged_df = get_latest_extractions(
        landed_df.filter(in_interval(col("pickup_datetime"), start, end)), payments
    )
    return _load_interval(staged_table(warehouse), staged_df, start, end, full_refresh)


def refresh_daily_report(
    warehouse: Warehouse,
    start: DateTimeLike,
    end: DateTimeLike,
    full_refresh: bool = False,
) -> DataFrame:
    """Rebuild the report for the days in ``[start, end)`` from the staging table and return the full report."""
    _require_whole_days(start, end)
    staged_df = staged_table(warehouse).read_between("pickup_datetime", start, end)
    totals_df = aggregate_daily_totals(
        staged_df.filter(in_interval(col("pickup_datetime"), start, end))
    )
    return _load_interval(report_table(warehouse), totals_df, start, end, full_refresh)


def build_table_checks(
    start: DateTimeLike, end: DateTimeLike
) -> dict[str, list[Check]]:
    """Build the job's data quality checks, keyed by table name."""
    interval_params = {"start": str(as_datetime(start)), "end": str(as_datetime(end))}
    return {
        PAYMENTS_TABLE: payment_checks(),
        STAGED_TABLE: [
            not_null("pickup_datetime"),
            not_null("taxi_type"),
            non_negative("trip_distance"),
            CustomSql(
                "pickup_datetime",
                _NULL_PICKUP_COUNT_SQL,
                expected=0,
                parameters=interval_params,
            ),
        ],
        REPORT_TABLE: [non_negative("trip_count")],
    }


def check_tables(
    warehouse: Warehouse,
    start: DateTimeLike,
    end: DateTimeLike,
    table_names: Iterable[str] = (PAYMENTS_TABLE, STAGED_TABLE, REPORT_TABLE),
) -> CheckedRun:
    """Run the data quality checks on the stored tables without reloading them. The run's output is the report."""
    checks = build_table_checks(start, end)
    results = check_stored(warehouse, {name: checks[name] for name in table_names})
    return record_run(
        warehouse, "interval_checks", results, report_table(warehouse).read()
    )


def process_interval(
    warehouse: Warehouse,
    landed_df: DataFrame,
    payments: DataFrame,
    start: DateTimeLike,
    end: DateTimeLike,
    full_refresh: bool = False,
) -> CheckedRun:
    """Store the payment lookup, stage an interval of landed trips, and refresh the daily report.

    Each table is checked after it is loaded. Violations do not fail the run, so checks run concurrently with the next load.
    """
    checks = build_table_checks(start, end)

    def check_table(table_name: str) -> DataFrame:
        return check_stored(warehouse, {table_name: checks[table_name]})

    stored_payments = warehouse.store(PAYMENTS_TABLE, payments)
    payment_results, _ = run_concurrently(
        warehouse.spark,
        lambda: check_table(PAYMENTS_TABLE),
        lambda: stage_interval(
            warehouse, landed_df, stored_payments, start, end, full_refresh
        ),
    )
    staging_results, report = run_concurrently(
        warehouse.spark,
        lambda: check_table(STAGED_TABLE),
        lambda: refresh_daily_report(warehouse, start, end, full_refresh),
    )
    results = union_all([payment_results, staging_results, check_table(REPORT_TABLE)])
    return record_run(warehouse, "interval_report", results, report)


def run_interval(
    warehouse: Warehouse,
    folder: str,
    payments: DataFrame,
    start: DateTimeLike,
    end: DateTimeLike,
    services: Iterable[str] = ("yellow",),
    full_refresh: bool = False,
) -> CheckedRun:
    """Run the job end to end on the monthly files in ``folder``. ``full_refresh`` rebuilds all of its tables.

    Missing or unreadable months are skipped and recorded in the ``skipped_months`` table.
    """
    _require_whole_days(start, end)
    load_summary = land_months(
        warehouse, folder, services, start, end, full_refresh=full_refresh
    )
    warehouse.store(
        "skipped_months",
        load_summary.select("taxi_type", "file_month", "status").filter(
            "status != 'loaded'"
        ),
    )
    landed_df = landing_table(warehouse).read_between("pickup_datetime", start, end)
    return process_interval(warehouse, landed_df, payments, start, end, full_refresh)


def _load_interval(
    table: Table,
    df: DataFrame,
    start: DateTimeLike,
    end: DateTimeLike,
    full_refresh: bool,
) -> DataFrame:
    if full_refresh:
        return table.replace(df).read()
    return replace_interval(table, df, table.dates.time_column, start, end).read()


def _require_whole_days(start: DateTimeLike, end: DateTimeLike) -> None:
    if any(as_datetime(bound).time() != time.min for bound in (start, end)):
        raise ValueError("a daily report needs an interval of whole days")
