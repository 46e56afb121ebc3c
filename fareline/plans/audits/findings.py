"""Audits that identify and locate data quality issues in trip data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    count_if,
    lit,
    stack,
    struct,
    xxhash64,
)

from fareline.functions.hashing import row_hash_hex
from fareline.functions.times import DateTimeLike, epoch_seconds, month_of
from fareline.operators.csv_records import records_of_lines, typed_records
from fareline.operators.dedup import find_duplicate_keys
from fareline.operators.joins import join_lookup
from fareline.operators.unions import union_all
from fareline.plans.ingest.csv_layouts import (
    STRICT,
    TIME_PREFIXES,
    lines_of_service,
    trip_identity,
    trip_times,
)
from fareline.plans.star import staging
from fareline.plans.star.trips import TRIP_KEY
from fareline.quality.checks import Relationship
from fareline.quality.freshness import grade_freshness
from fareline.storage import materialize

# The pickup time column of each raw trip table.
PICKUP_COLUMNS = {
    model.raw_table: model.columns["pickup_datetime"] for model in staging.MODELS
}


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the numbered yellow and green CSV lines that fail strict validation, with the rejection reason."""

    def validate_lines(service: str) -> DataFrame:
        layout = STRICT.layout(service)
        records = typed_records(
            records_of_lines(lines_of_service(lines, service), layout), layout
        )
        return records.select(
            "file_name", "line_no", "reason", "column_name", "line_text"
        )

    return union_all(map(validate_lines, TIME_PREFIXES)).filter("reason IS NOT NULL")


def find_duplicate_row_ids(raw_trips: DataFrame, service: str) -> DataFrame:
    """Return the row hashes shared by multiple raw rows, with row, file and distinct key (``n_variants``) counts.

    One variant means a duplicate trip. More mean a collision: different trips whose key fields concatenate to the
    same string.
    """
    key_columns = trip_identity(service)
    # Rows that share a hash also share this fingerprint, which is much cheaper to compute and shuffle.
    key_parts = (
        epoch_seconds(col(name)) if name in trip_times(service) else col(name)
        for name in key_columns
    )
    fingerprinted = raw_trips.withColumn(
        "fingerprint", xxhash64(concat_ws("", *key_parts))
    )
    duplicate_fingerprints = materialize(
        find_duplicate_keys(fingerprinted, ["fingerprint"]).select("fingerprint"),
        "fingerprints",
    )

    candidates = (
        join_lookup(fingerprinted, duplicate_fingerprints, "fingerprint", "left_semi")
        .groupBy(*key_columns, "file_month")
        .count()
    )
    row_id = row_hash_hex([raw_trips.schema[name] for name in key_columns])
    row_id_counts = candidates.groupBy(row_id.alias("unique_row_id")).agg(
        F.sum("count").alias("n_rows"),
        count_distinct(struct(*key_columns)).alias("n_variants"),
        count_distinct("file_month").alias("n_files"),
    )
    return row_id_counts.filter("n_rows > 1")


def find_unmatched_locations(
    trips: DataFrame, location_columns: Sequence[str], zones: DataFrame
) -> DataFrame:
    """Return one row per trip and location column whose value is missing from the zone dimension.

    The location columns are unpivoted and checked in a single join, so ``trips`` is computed only once.
    """
    stack_args = (expr for name in location_columns for expr in (lit(name), col(name)))
    locations = stack(lit(len(location_columns)), *stack_args).alias(
        "column_name", "missing_location_id"
    )
    unpivoted = trips.select(locations, *TRIP_KEY)
    return (
        Relationship("missing_location_id", zones, "location_id")
        .violations(unpivoted)
        .select(unpivoted.columns)
    )


def grade_source_freshness(
    raw_tables: Mapping[str, DataFrame],
    as_of: DateTimeLike,
    warn_hours: float = 24,
    error_hours: float = 48,
) -> DataFrame:
    """Return the freshness status of each raw trip table, based on the age of its latest pickup."""
    freshness_results = (
        grade_freshness(
            table_name,
            raw_trips,
            PICKUP_COLUMNS[table_name],
            as_of,
            warn_hours,
            error_hours,
        )
        for table_name, raw_trips in raw_tables.items()
    )
    return union_all(freshness_results).withColumnRenamed("newest", "newest_pickup")


def count_pickups_by_file_month(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per raw table and ``file_month`` whose pickup time is before, in or after that month, or null."""

    def count_pickups(table_name: str, raw_trips: DataFrame) -> DataFrame:
        pickup_month = month_of(col(PICKUP_COLUMNS[table_name]))
        file_month = month_of(col("file_month"))
        return raw_trips.groupBy(
            lit(table_name).alias("source_name"), "file_month"
        ).agg(
            count_if(pickup_month < file_month).alias("earlier_rows"),
            count_if(pickup_month == file_month).alias("own_month_rows"),
            count_if(pickup_month > file_month).alias("later_rows"),
            count_if(pickup_month.isNull()).alias("undated_rows"),
        )

    return union_all(
        count_pickups(table_name, raw_trips)
        for table_name, raw_trips in raw_tables.items()
    )
