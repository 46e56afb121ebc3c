"""Append monthly Parquet files to a landing table. Duplicates are kept here and removed during staging."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract
from pyspark.sql.types import StructType

from fareline.concurrency import run_concurrently
from fareline.functions.names import snake_case_columns
from fareline.functions.times import DateTimeLike, utc_now, timestamp_ntz_literal
from fareline.operators.frames import create_literal_df
from fareline.operators.unions import union_diagonal
from fareline.sources.monthly_files import (
    MonthlyFile,
    find_files,
    months_between,
    source_file_name,
)
from fareline.sources.parquet_files import (
    JOB_FAILURES,
    extract_file_read_error,
    find_file_read_error,
    scan_schema_groups,
)
from fareline.warehouse import DatePartition, Table, Warehouse
from fareline.warehouse.merges import append_widening

log = logging.getLogger(__name__)

BY_PICKUP_MONTH = DatePartition("pickup_month", "pickup_datetime", "month")

LANDING_COLUMNS = """
    taxi_type STRING, extracted_at TIMESTAMP_NTZ, vendor_id BIGINT, pickup_datetime TIMESTAMP_NTZ,
    dropoff_datetime TIMESTAMP_NTZ, passenger_count INT, trip_distance DOUBLE, ratecode_id STRING,
    store_and_fwd_flag STRING, pu_location_id BIGINT, do_location_id BIGINT, payment_type BIGINT,
    fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE,
    improvement_surcharge DOUBLE, total_amount DOUBLE, congestion_surcharge DOUBLE, ehail_fee DOUBLE,
    trip_type INT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ,
    lpep_pickup_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ"""

# These names are all lowercase in some files, so snake_case conversion cannot detect their word boundaries.
_ID_COLUMN_RENAMES = {
    name.replace("_", ""): name
    for name in ("vendor_id", "ratecode_id", "pu_location_id", "do_location_id")
}


def landing_table(warehouse: Warehouse) -> Table:
    """Return the append-only landing table of all extracted rows."""
    return warehouse.table("landed_trips", BY_PICKUP_MONTH)


def with_standard_time_columns(trips: DataFrame) -> DataFrame:
    """Copy service-specific pickup and dropoff timestamps to the standard columns, unless those already exist."""
    for prefix in ("tpep", "lpep"):
        for name in ("pickup_datetime", "dropoff_datetime"):
            if name not in trips.columns and f"{prefix}_{name}" in trips.columns:
                trips = trips.withColumn(name, col(f"{prefix}_{name}"))
    return trips


def land_months(
    warehouse: Warehouse,
    folder: str,
    services: Iterable[str],
    start: DateTimeLike,
    end: DateTimeLike,
    run_time: DateTimeLike | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Append each service's files for the months from ``start`` to ``end`` and return a load summary.

    All rows share one ``extracted_at``: ``run_time`` in UTC, defaulting to now. New columns are added to the table's
    schema, and ``full_refresh`` overwrites the table. Each month is either loaded in full or skipped with a warning.
    The summary has one row per ``taxi_type`` and ``file_month``, with its ``status`` (loaded, missing or unreadable),
    row count, and earliest and latest pickup time.

    Files are loaded in a single pass. Only after a file read error is each month validated separately and the load
    retried with the readable months.
    """
    spark = warehouse.spark
    table = landing_table(warehouse)
    services, months = list(dict.fromkeys(services)), months_between(start, end)
    extracted_at = utc_now() if run_time is None else timestamp_ntz_literal(run_time)

    def load_files(files: Sequence[MonthlyFile]) -> None:
        df = (
            _read_landing_rows(spark, files)
            .drop("_file")
            .withColumn("extracted_at", extracted_at)
        )
        # A monthly file has few pickups from other months, so there is no need to repartition before writing.
        (table.replace if full_refresh else partial(append_widening, table))(
            df, clustered=True
        )

    readable_files = source_files = find_files(
        spark, folder, services, months, "parquet"
    )
    try:
        load_files(source_files)
    except JOB_FAILURES as exc:
        if not extract_file_read_error(exc):
            raise
        readable_files = _filter_readable_months(spark, source_files)
        load_files(readable_files)

    statuses = {(service, month): "missing" for service in services for month in months}
    for status, files in (("unreadable", source_files), ("loaded", readable_files)):
        statuses |= {(file.service, file.month): status for file in files}
    return _build_load_summary(spark, statuses, readable_files)


def ingest_months(
    warehouse: Warehouse,
    folder: str,
    services: Iterable[str],
    start: DateTimeLike,
    end: DateTimeLike,
    run_time: DateTimeLike | None = None,
) -> DataFrame:
    """Run :func:`land_months` and return the landing table."""
    land_months(warehouse, folder, services, start, end, run_time)
    return landing_table(warehouse).read()


def _read_landing_rows(spark: SparkSession, files: Sequence[MonthlyFile]) -> DataFrame:
    """Read files into the landing schema, keeping extra columns and adding the source file name as ``_file``."""
    column_types = {
        field.name: field.dataType for field in StructType.fromDDL(LANDING_COLUMNS)
    }
    dfs = [create_literal_df(spark, [], f"{LANDING_COLUMNS}, _file STRING")]
    for service in dict.fromkeys(file.service for file in files):
        for raw_df in scan_schema_groups(
            spark, [file.path for file in files if file.service == service]
        ):
            renamed_df = raw_df.select("*", source_file_name()).toDF(
                *snake_case_columns(raw_df, _ID_COLUMN_RENAMES).columns, "_file"
            )
            trips = with_standard_time_columns(renamed_df)
            casts = {
                name: col(name).cast(column_types[name])
                for name in trips.columns
                if name in column_types
            }
            dfs.append(trips.withColumns({**casts, "taxi_type": lit(service)}))
    return union_diagonal(dfs)


def _filter_readable_months(
    spark: SparkSession, files: Sequence[MonthlyFile]
) -> list[MonthlyFile]:
    def get_files_if_readable(service: str, month: str) -> list[MonthlyFile]:
        month_files = [
            file for file in files if (file.service, file.month) == (service, month)
        ]
        read_error = find_file_read_error(spark, [file.path for file in month_files])
        if read_error:
            log.warning("skipped the %s files of %s: %s", service, month, read_error)
        return [] if read_error else month_files

    service_months = dict.fromkeys((file.service, file.month) for file in files)
    return [
        file
        for month_files in run_concurrently(
            spark, *(partial(get_files_if_readable, *key) for key in service_months)
        )
        for file in month_files
    ]


def _build_load_summary(
    spark: SparkSession,
    statuses: Mapping[tuple[str, str], str],
    loaded_files: Sequence[MonthlyFile],
) -> DataFrame:
    status_rows = [
        (*service_month, status) for service_month, status in statuses.items()
    ]
    status_df = create_literal_df(
        spark, status_rows, "taxi_type STRING, month STRING, status STRING"
    )
    month = regexp_extract("_file", r"_tripdata_(\d{4}-\d\d)", 1).alias("month")
    totals = _read_landing_rows(spark, loaded_files).groupBy("taxi_type", month)
    totals = totals.agg(count("*"), F.min("pickup_datetime"), F.max("pickup_datetime"))
    totals = totals.toDF(
        "taxi_type", "month", "rows_landed", "first_pickup", "last_pickup"
    )
    load_summary = status_df.join(totals, ["taxi_type", "month"], "left").fillna(
        {"rows_landed": 0}
    )
    return load_summary.withColumn(
        "month", col("month").cast("date")
    ).withColumnRenamed("month", "file_month")
