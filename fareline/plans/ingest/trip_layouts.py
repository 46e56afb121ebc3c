"""Read-optimized layouts for raw trips: daily partitions sorted by vendor, or evenly sized files per month."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from fareline.functions.times import DateTimeLike
from fareline.operators.frames import create_literal_df
from fareline.operators.joins import join_lookup
from fareline.sources.parquet_files import file_size_stats
from fareline.warehouse import DatePartition, Table, Warehouse
from fareline.warehouse.partitions import build_partition_filter

BY_DROPOFF_DATE = DatePartition("dropoff_date", "tpep_dropoff_datetime")

# With at least this many rows per file, hashing alone balances the files: their sizes deviate by about 1%.
_MIN_ROWS_FOR_RANDOM_SPLIT = 10_000


def store_clustered(warehouse: Warehouse, yellow: DataFrame) -> Table:
    """Create or replace the yellow trip table, partitioned by dropoff date and sorted by vendor within each file."""
    return warehouse.table(
        "yellow_trips_clustered", BY_DROPOFF_DATE, sort_by=["vendorid"]
    ).replace(yellow)


def find_vendors_by_dropoff_range(
    trips: Table, start: DateTimeLike, end: DateTimeLike
) -> DataFrame:
    """Return the distinct vendors with a dropoff in ``[start, end]``, pruning partitions if partitioned by dropoff date."""
    return (
        trips.read_between(BY_DROPOFF_DATE.time_column, start, end)
        .select("vendorid")
        .distinct()
    )


def repartition_months(
    spark: SparkSession, source_path: str, target_path: str, files_per_month: int = 4
) -> DataFrame:
    """Rewrite the Parquet data at ``source_path`` as evenly sized files per ``file_month`` and return file statistics.

    A single job writes all months, with one task per file. Other partitions in ``target_path`` are preserved.
    """
    if files_per_month < 1:
        raise ValueError("a month needs at least one file")
    trips = spark.read.parquet(source_path)
    row_counts_by_month = dict(trips.groupBy("file_month").count().collect())
    repartitioned_df = _repartition_by_output_file(
        trips, row_counts_by_month, files_per_month
    )
    repartitioned_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        target_path, "overwrite", "file_month"
    )

    partition_filter = build_partition_filter(
        trips.schema["file_month"], [str(month) for month in row_counts_by_month]
    )
    return file_size_stats(
        spark.read.schema(trips.schema).parquet(target_path).filter(partition_filter),
        "file_month",
    )


def _repartition_by_output_file(
    trips: DataFrame, row_counts_by_month: Mapping[date, int], files_per_month: int
) -> DataFrame:
    """Distribute each month of a file scan evenly across dedicated partitions: by hash, or round-robin for small months."""
    month_plans = (
        (
            month,
            index * files_per_month,
            row_count < _MIN_ROWS_FOR_RANDOM_SPLIT * files_per_month,
        )
        for index, (month, row_count) in enumerate(row_counts_by_month.items())
    )
    months = create_literal_df(
        trips.sparkSession,
        month_plans,
        "file_month DATE, first_task INT, is_small BOOLEAN",
    )

    # Hashing the file path and row index instead of the values spreads duplicate rows and is deterministic across retries.
    hashed_df = trips.withColumn(
        "lot", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    large_months_df = join_lookup(
        hashed_df, months.filter("NOT is_small"), "file_month", "inner"
    )
    small_months_df = join_lookup(
        hashed_df, months.filter("is_small"), "file_month", "inner"
    )
    round_robin_df = small_months_df.withColumn(
        "lot", row_number().over(Window.partitionBy("file_month").orderBy("lot"))
    )

    partition_id = (col("first_task") + pmod("lot", lit(files_per_month))).cast("int")
    num_partitions = max(len(row_counts_by_month), 1) * files_per_month
    return (
        large_months_df.unionByName(round_robin_df)
        .repartitionById(num_partitions, partition_id)
        .select(trips.columns)
    )
