"""Entry points that run the incremental extract jobs on a data directory using a scratch warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fareline.functions.times import DateTimeLike
from fareline.plans.extracts import intervals
from fareline.plans.extracts.landing import BY_PICKUP_MONTH
from fareline.plans.extracts.reloads import Merge, apply_runs, count_changes_by_run
from fareline.sources.datasets import read_table
from fareline.warehouse import DatePartition, Warehouse
from fareline.warehouse.merges import delete_insert, replace_interval, upsert

START, END = "2022-01-01", "2022-03-01"


def stage_trip_interval(
    spark: SparkSession,
    data_dir: str,
    start: DateTimeLike = START,
    end: DateTimeLike = END,
) -> DataFrame:
    """Stage one interval and return the latest extraction of each trip with its payment type name."""
    return intervals.stage_interval(
        Warehouse.scratch(spark), *_read_inputs(spark, data_dir), start, end
    )


def daily_trips_report(
    spark: SparkSession,
    data_dir: str,
    start: DateTimeLike = START,
    end: DateTimeLike = END,
) -> DataFrame:
    """Store the daily report for one interval, run its data quality checks, and return the report."""
    warehouse = Warehouse.scratch(spark)
    intervals.stage_interval(warehouse, *_read_inputs(spark, data_dir), start, end)
    intervals.refresh_daily_report(warehouse, start, end)
    return intervals.check_tables(
        warehouse, start, end, [intervals.REPORT_TABLE]
    ).output


def run_interval_checks(
    spark: SparkSession,
    data_dir: str,
    start: DateTimeLike = START,
    end: DateTimeLike = END,
) -> DataFrame:
    """Process one interval and return the check results for the payment lookup, staged trips and report."""
    return intervals.process_interval(
        Warehouse.scratch(spark), *_read_inputs(spark, data_dir), start, end
    ).results


def merge_upsert_extracts(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = intervals.EXTRACT_KEY
) -> DataFrame:
    """Upsert the extraction runs in chronological order and return one row per trip."""
    return _merge_extract_runs(spark, data_dir, keys, upsert)


def delete_insert_extracts(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = intervals.EXTRACT_KEY
) -> DataFrame:
    """Merge the extraction runs by delete+insert, keeping all of a trip's rows from the latest run containing it."""
    return _merge_extract_runs(spark, data_dir, keys, delete_insert)


def extraction_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed and unchanged trips in each extraction run."""
    return count_changes_by_run(
        read_table(spark, data_dir, "trip_extracts"), intervals.EXTRACT_KEY
    )


def replace_time_interval(
    spark: SparkSession,
    data_dir: str,
    refreshed: tuple[DateTimeLike, DateTimeLike] = (
        "2022-02-10 12:00",
        "2022-02-20 06:00",
    ),
    withdrawn: tuple[DateTimeLike, DateTimeLike] = ("2022-01-05", "2022-01-08"),
) -> DataFrame:
    """Load the first run, overwrite the ``refreshed`` pickup range from the last run, and delete the ``withdrawn`` range."""
    extracts = read_table(spark, data_dir, "trip_extracts")
    extracted_at = col("extracted_at")
    first_run_df, last_run_df = (
        extracts.filter(extracted_at == extracts.select(agg_fn(extracted_at)).scalar())
        for agg_fn in (F.min, F.max)
    )
    table = (
        Warehouse.scratch(spark)
        .table("trips", DatePartition("pickup_date", "pickup_datetime"))
        .replace(first_run_df)
    )
    replace_interval(table, last_run_df, "pickup_datetime", *refreshed)
    return replace_interval(
        table, extracts.filter(lit(False)), "pickup_datetime", *withdrawn
    ).read()


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "trip_extracts"), read_table(
        spark, data_dir, "payment_lookup"
    )


def _merge_extract_runs(
    spark: SparkSession, data_dir: str, keys: Sequence[str], merge_fn: Merge
) -> DataFrame:
    table = Warehouse.scratch(spark).table("trips", BY_PICKUP_MONTH)
    return apply_runs(
        table, read_table(spark, data_dir, "trip_extracts"), keys, merge_fn
    ).read()
