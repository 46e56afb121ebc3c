"""Entry points that run the ingestion jobs on a data directory using a scratch warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, octet_length

from fareline.concurrency import run_concurrently
from fareline.functions.times import DateTimeLike
from fareline.operators.frames import repartition_for_parallelism
from fareline.operators.python_steps import Step, python_transform
from fareline.operators.unions import union_all
from fareline.plans.ingest import paged_rides, products, trip_layouts
from fareline.plans.ingest.labelling import LABELLED_TRIP_COLUMNS, label_green_trips
from fareline.sources.datasets import expose_table, read_table, table_path
from fareline.sources.paged_api import StoredPages, read_pages
from fareline.storage import materialize, scratch_folder
from fareline.warehouse import Warehouse

FILE_PREFIXES = (
    "yellow_tripdata_2020-",
    "green_tripdata_2020-",
    "yellow_tripdata_2021-03",
)


def build_clustered_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create external, materialized and clustered (partitioned and sorted) yellow trip tables, and return the clustered one."""
    warehouse = Warehouse.scratch(spark)
    external_df = expose_table(warehouse, data_dir, "yellow_tripdata").drop(
        "file_month"
    )
    clustered_table, _ = run_concurrently(
        spark,
        partial(trip_layouts.store_clustered, warehouse, external_df),
        partial(warehouse.store, "yellow_trips", external_df),
    )
    return clustered_table.scan()


def vendors_in_dropoff_range(
    spark: SparkSession,
    data_dir: str,
    start: DateTimeLike = "2024-03-01",
    end: DateTimeLike = "2024-03-15",
) -> DataFrame:
    """Return the distinct vendors with a yellow trip dropoff in ``[start, end]``, using a table partitioned by dropoff date."""
    trips = read_table(spark, data_dir, "yellow_tripdata").drop("file_month")
    return trip_layouts.find_vendors_by_dropoff_range(
        trip_layouts.store_clustered(Warehouse.scratch(spark), trips), start, end
    )


def distinct_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow trips and distinct pickup zones in both the external table and a materialized copy."""
    warehouse = Warehouse.scratch(spark)
    external_df = expose_table(warehouse, data_dir, "yellow_tripdata")
    return union_all(
        df.agg(
            lit(table_kind).alias("table_kind"),
            count("*").alias("row_count"),
            count("pulocationid").alias("located_rows"),
            count_distinct("pulocationid").alias("distinct_pickup_zones"),
        )
        for table_kind, df in {
            "external": external_df,
            "stored": warehouse.store("yellow_trips", external_df),
        }.items()
    )


def repartition_trip_month(
    spark: SparkSession, data_dir: str, files_per_month: int = 4
) -> DataFrame:
    """Rewrite each month of yellow trips as evenly sized files and return their row count and size statistics."""
    source_path = table_path(data_dir, "yellow_tripdata")
    return trip_layouts.repartition_months(
        spark, source_path, scratch_folder(spark, "months"), files_per_month
    )


def csv_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV file's line count and uncompressed size in bytes, counting one byte per line ending."""
    lines_by_file = read_table(spark, data_dir, "trip_csv_lines").groupBy("file_name")
    return lines_by_file.agg(
        count("*").alias("line_count"),
        F.sum(octet_length("line_text") + 1).alias("byte_count"),
    )


def load_paged_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rides from the recorded API pages and return the stored table."""
    return paged_rides.load_rides(
        Warehouse.scratch(spark), _recorded_api(spark, data_dir)
    )


def paged_feed_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page where pagination stopped for each API feed, and whether it was empty, missing or broken."""
    return read_pages(_recorded_api(spark, data_dir)).endings


def payment_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API rides by raw payment type, showing the spelling variants that an exact match would miss."""
    return (
        _read_api_rides(spark, data_dir)
        .groupBy("payment_type")
        .agg(count("*").alias("ride_count"))
    )


def pickup_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest UTC pickup dates of the API rides."""
    return paged_rides.get_pickup_date_range(_read_api_rides(spark, data_dir))


def payment_share(
    spark: SparkSession, data_dir: str, payment_type: str = "Credit"
) -> DataFrame:
    """Return the percentage of API rides with the given payment type (credit card by default)."""
    return _read_api_rides(spark, data_dir).agg(
        paged_rides.payment_percentage(payment_type).alias("credit_card_pct")
    )


def total_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the tips across all API rides."""
    return _read_api_rides(spark, data_dir).agg(
        paged_rides.tip_total().alias("total_tips")
    )


def project_product_fields(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = products.DEFAULT_FIELDS,
    default: str = products.ABSENT,
) -> DataFrame:
    """Extract the selected fields as strings from every product in the catalogue responses."""
    return products.project_fields(
        read_table(spark, data_dir, "product_documents"), fields, default
    )


def avg_price_by_brand(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = products.DEFAULT_FIELDS
) -> DataFrame:
    """Store and return the ranking of brands by average price."""
    documents = read_table(spark, data_dir, "product_documents")
    json_folder = scratch_folder(spark, "json")
    return products.load_brand_prices(
        Warehouse.scratch(spark), documents, f"{json_folder}/products", fields
    )


def apply_user_transform(
    spark: SparkSession,
    data_dir: str,
    step: Step = label_green_trips,
    output_schema: str = LABELLED_TRIP_COLUMNS,
) -> DataFrame:
    """Apply a Python transform step to all green trips and append its output to a stored table."""
    output_df = python_transform(
        read_table(spark, data_dir, "green_tripdata"), step, output_schema
    )
    return Warehouse.scratch(spark).table("step_output").append(output_df).read()


def _recorded_api(spark: SparkSession, data_dir: str) -> StoredPages:
    return StoredPages(read_table(spark, data_dir, "ride_pages"))


def _read_api_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return paged_rides.parse_rides(read_pages(_recorded_api(spark, data_dir)).records)
