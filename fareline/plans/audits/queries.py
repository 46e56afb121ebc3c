"""Run data quality checks and audits on a data directory, using a scratch warehouse for output tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.times import DateTimeLike
from fareline.operators.dedup import find_duplicate_keys
from fareline.operators.unions import union_all
from fareline.plans.audits import findings
from fareline.plans.star import trips
from fareline.sources.datasets import read_table
from fareline.warehouse import Warehouse


def check_duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip keys shared by multiple staged rows before deduplication."""
    return find_duplicate_keys(
        trips.stage_trips(trips.read_raw_trips(spark, data_dir)), trips.TRIP_KEY
    )


def check_row_id_unique(
    spark: SparkSession, data_dir: str, service: str = "yellow"
) -> DataFrame:
    """Return the row hashes shared by multiple raw trips, distinguishing duplicates from collisions."""
    return findings.find_duplicate_row_ids(
        read_table(spark, data_dir, f"{service}_tripdata"), service
    )


def check_source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: DateTimeLike = "2025-12-02 12:00",
    warn_hours: float = 24,
    error_hours: float = 48,
) -> DataFrame:
    """Return the freshness status of each raw trip table, based on the age of its latest pickup."""
    return findings.grade_source_freshness(
        _read_raw_tables(spark, data_dir), as_of, warn_hours, error_hours
    )


def audit_file_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each monthly file whose pickup falls in a different month.

    An incremental load misses late-arriving rows. Future-dated rows advance its watermark, so it also misses
    subsequently delivered trips that start before them.
    """
    return findings.count_pickups_by_file_month(_read_raw_tables(spark, data_dir))


def audit_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yellow and green CSV lines that fail strict validation to a quarantine table and return it."""
    rejected_lines = findings.find_rejected_lines(
        read_table(spark, data_dir, "trip_csv_lines")
    )
    return Warehouse.scratch(spark).store("csv_quarantine", rejected_lines)


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in findings.PICKUP_COLUMNS}
