"""Star schema jobs that read from a data directory and write to a scratch warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.times import DateTimeLike, as_datetime
from fareline.operators.frames import estimated_bytes
from fareline.operators.joins import BROADCAST_LIMIT_BYTES
from fareline.plans.star import staging, trips
from fareline.sources.datasets import expose_table, read_table
from fareline.warehouse import Warehouse


def stage_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view of green trips with standardized column names and types."""
    return _create_staging_view(spark, data_dir, staging.GREEN)


def stage_yellow_trips(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Create a view of yellow trips with standardized names and types. If ``strict``, failed casts raise on read."""
    return _create_staging_view(spark, data_dir, staging.YELLOW, strict)


def stage_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view of for-hire trips that have a dispatching base, with standardized column names."""
    return _create_staging_view(spark, data_dir, staging.FOR_HIRE)


def union_services_dev_month(
    spark: SparkSession,
    data_dir: str,
    target: str = "dev",
    sample: staging.Period = staging.DEV_SAMPLE,
) -> DataFrame:
    """Union the staged trips of both services into one table, limited to the ``sample`` period for ``dev``."""
    unioned_df = trips.stage_trips(
        trips.read_raw_trips(spark, data_dir), staging.get_target_period(target, sample)
    )
    return Warehouse.scratch(spark).store("int_trips_unioned", unioned_df)


def dedup_enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trips of both services, add the trip ID and payment description, and store the result."""
    deduplicated_df = trips.deduplicate_trips(trips.read_raw_trips(spark, data_dir))
    enriched_df = trips.enrich_trips(
        deduplicated_df, read_table(spark, data_dir, "payment_lookup")
    )
    return Warehouse.scratch(spark).store("int_trips", enriched_df)


def _create_staging_view(
    spark: SparkSession,
    data_dir: str,
    model: staging.StagingModel,
    strict: bool = False,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    expose_table(warehouse, data_dir, model.raw_table)
    return model.publish(warehouse, strict=strict)
