"""Build the trip fact table from raw rows: one row per trip, enriched with payment and zone names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc_nulls_last, lit

from fareline.functions.hashing import surrogate_key
from fareline.functions.times import epoch_micros, count_minute_boundaries
from fareline.operators.dedup import keep_first
from fareline.operators.frames import rebalance_for_write
from fareline.operators.joins import join_lookup
from fareline.operators.unions import union_all
from fareline.plans.star.staging import GREEN, YELLOW, Period
from fareline.quality.schema_contract import enforce
from fareline.sources.datasets import read_table
from fareline.warehouse import DatePartition

# Raw trips by service type.
RawTrips = Mapping[str, DataFrame]

CAB_SERVICES = {"Green": GREEN, "Yellow": YELLOW}
TRIP_KEY = ("service_type", "vendor_id", "pickup_datetime", "pickup_location_id")
BY_PICKUP_MONTH = DatePartition("pickup_month", "pickup_datetime", "month")

FACT_COLUMNS = """
    trip_id STRING, vendor_id BIGINT, service_type STRING, rate_code_id INT,
    pickup_location_id BIGINT, pickup_borough STRING, pickup_zone STRING,
    dropoff_location_id BIGINT, dropoff_borough STRING, dropoff_zone STRING,
    pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ, store_and_fwd_flag STRING,
    passenger_count INT, trip_distance DECIMAL(18, 3), trip_type INT, trip_duration_minutes BIGINT,
    fare_amount DECIMAL(18, 3), extra DECIMAL(18, 3), mta_tax DECIMAL(18, 3), tip_amount DECIMAL(18, 3),
    tolls_amount DECIMAL(18, 3), ehail_fee DECIMAL(18, 3), improvement_surcharge DECIMAL(18, 3),
    total_amount DECIMAL(18, 3), payment_type BIGINT, payment_type_description STRING"""

_STREET_HAIL = 1


def read_raw_trips(spark: SparkSession, data_dir: str, *services: str) -> RawTrips:
    """Read the raw trips of the given service types from a data directory, defaulting to both services."""
    return {
        name: read_table(spark, data_dir, CAB_SERVICES[name].raw_table)
        for name in services or CAB_SERVICES
    }


def union_services(staged_trips: Mapping[str, DataFrame]) -> DataFrame:
    """Union staged trips into a common schema, adding a ``service_type`` column.

    Yellow cabs are street-hail only, so their records have no trip type or e-hail fee and get default values.
    """
    defaults = {
        "trip_type": lit(_STREET_HAIL),
        "ehail_fee": lit(0).cast("decimal(18, 3)"),
    }

    def align_schema(service: str, trips_df: DataFrame) -> DataFrame:
        columns = (
            name if name in trips_df.columns else defaults[name].alias(name)
            for name in GREEN.columns
        )
        return trips_df.select(*columns, lit(service).alias("service_type"))

    return union_all(
        align_schema(service, trips_df) for service, trips_df in staged_trips.items()
    )


def stage_trips(raw_trips: RawTrips, period: Period | None = None) -> DataFrame:
    """Stage and union the trips of all services, keeping duplicates."""
    return union_services(
        {
            service: CAB_SERVICES[service].apply(df, period)
            for service, df in raw_trips.items()
        }
    )


def deduplicate_trips(raw_trips: RawTrips, period: Period | None = None) -> DataFrame:
    """Return one staged row per trip, preferring the earliest dropoff, then the highest total (charge over refund).

    Deduplication runs on raw rows, before amounts are rounded, which also avoids converting the dropped rows.
    """

    def deduplicate_service(service: str, df: DataFrame) -> DataFrame:
        model = CAB_SERVICES[service]
        key_columns = [
            model.columns[name]
            for name in ("pickup_datetime", "pickup_location_id", "vendor_id")
        ]
        order_by = [
            asc_nulls_last(model.columns["dropoff_datetime"]),
            desc_nulls_last("total_amount"),
        ]
        return keep_first(model.kept_rows(df, period), key_columns, order_by)

    return stage_trips(
        {service: deduplicate_service(service, df) for service, df in raw_trips.items()}
    )


def repartition_by_month(trips_df: DataFrame) -> DataFrame:
    """Repartition trips by pickup month for a write partitioned by :data:`BY_PICKUP_MONTH`."""
    month = BY_PICKUP_MONTH.name
    return rebalance_for_write(
        trips_df.withColumn(month, BY_PICKUP_MONTH.value()), col(month)
    ).drop(month)


def enrich_trips(trips_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Add ``trip_id`` and the payment description. Null payment codes default to 0."""
    lookup_df = payments_df.selectExpr(
        "payment_type_id AS payment_type", "payment_type_name"
    )
    joined_df = join_lookup(
        fill_missing_payment_code(trips_df), lookup_df, "payment_type"
    )
    # Use epoch microseconds, as formatting a timestamp as a string would cost more than hashing it.
    key_columns = [
        epoch_micros(col(name)) if name == "pickup_datetime" else name
        for name in TRIP_KEY
    ]
    leading_columns = ("vendor_id", "service_type")
    return joined_df.select(
        surrogate_key(key_columns).alias("trip_id"),
        *leading_columns,
        *(name for name in trips_df.columns if name not in leading_columns),
        coalesce("payment_type_name", lit("Unknown")).alias("payment_type_description"),
    )


def fill_missing_payment_code(trips_df: DataFrame) -> DataFrame:
    """Replace null payment codes with 0."""
    return trips_df.fillna({"payment_type": 0})


def with_zone(trips_df: DataFrame, zones_df: DataFrame, prefix: str) -> DataFrame:
    """Add the ``pickup`` or ``dropoff`` borough and zone from the zone dimension; null if unmatched."""
    lookup_df = zones_df.selectExpr(
        f"location_id AS {prefix}_location_id",
        f"borough AS {prefix}_borough",
        f"zone AS {prefix}_zone",
    )
    return join_lookup(trips_df, lookup_df, f"{prefix}_location_id")


def build_trip_fact(enriched_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Add the pickup zone, dropoff zone and duration to enriched trips, and enforce the fact table schema."""
    with_zones_df = with_zone(
        with_zone(enriched_df, zones_df, "pickup"), zones_df, "dropoff"
    )
    duration = count_minute_boundaries(col("pickup_datetime"), col("dropoff_datetime"))
    return enforce(
        with_zones_df.withColumn("trip_duration_minutes", duration), FACT_COLUMNS
    )
