"""Exact analytical queries on raw trips. ``zones`` is the zone lookup table.

Trips are aggregated by location id before zone names are joined, so those joins process one row per location.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    isnan,
)

from fareline.functions.times import (
    DateTimeLike,
    as_datetime,
    date_of,
    epoch_seconds,
    in_interval,
)
from fareline.operators.joins import join_lookup
from fareline.operators.ranking import top_k
from fareline.sources.csv_files import read_lookup

_SAMPLE_COLUMNS = (
    "tpep_pickup_datetime",
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "total_amount",
)


def count_short_trips(
    green_trips: DataFrame, start: DateTimeLike, end: DateTimeLike, max_miles: float
) -> DataFrame:
    """Count trips of at most ``max_miles`` picked up in ``[start, end)``."""
    is_short_in_interval = in_interval(col("lpep_pickup_datetime"), start, end) & (
        col("trip_distance") <= max_miles
    )
    return green_trips.filter(is_short_in_interval).agg(count("*").alias("trip_count"))


def count_zero_fare_trips(trips: DataFrame) -> DataFrame:
    """Count trips with a fare of zero."""
    # Parquet orders -0.0 below 0.0, so a pushed-down equality predicate would skip it.
    return trips.filter(col("fare_amount").between(-0.0, 0.0)).agg(
        count("*").alias("no_fare_count")
    )


def find_longest_distance_trip(green_trips: DataFrame, below_miles: float) -> DataFrame:
    """Return the pickup day and distance of the longest trip under ``below_miles``; longer ones are meter errors."""
    plausible_trips = green_trips.filter(col("trip_distance") < below_miles)
    distances = plausible_trips.select(
        date_of(col("lpep_pickup_datetime")).alias("pickup_day"), "trip_distance"
    )
    return distances.orderBy(desc("trip_distance"), asc_nulls_last("pickup_day")).limit(
        1
    )


def get_max_trip_duration(yellow_trips: DataFrame) -> DataFrame:
    """Return the maximum trip duration in hours, rounded to two decimal places."""
    duration_seconds = epoch_seconds(col("tpep_dropoff_datetime")) - epoch_seconds(
        col("tpep_pickup_datetime")
    )
    max_hours = F.round(F.max(duration_seconds).cast("decimal(20, 0)") / 3600, 2)
    return yellow_trips.agg(max_hours.cast("double").alias("max_hours"))


def find_top_revenue_zone(
    green_trips: DataFrame, zones: DataFrame, day: DateTimeLike
) -> DataFrame:
    """Return the pickup zone with the highest total amount on ``day``."""
    is_on_day = in_interval(
        col("lpep_pickup_datetime"), day, as_datetime(day) + timedelta(days=1)
    )
    by_location = _aggregate_by_location(
        green_trips.filter(is_on_day),
        "pulocationid",
        F.sum("total_amount").alias("amount"),
        zones,
    )
    zone_totals = by_location.groupBy("zone_name").agg(
        F.round(F.sum("amount"), 2).alias("total_amount")
    )
    return zone_totals.orderBy(
        desc_nulls_last("total_amount"), asc_nulls_last("zone_name")
    ).limit(1)


def find_largest_tip_dropoff(
    trips: DataFrame, zones: DataFrame, pickup_zone: str
) -> DataFrame:
    """Return the dropoff zone with the largest single tip among trips from ``pickup_zone``."""
    tip = col("tip_amount")
    pickup_locations = zones.filter(col("zone_name") == pickup_zone).selectExpr(
        "locationid AS pulocationid"
    )
    matching_trips = join_lookup(
        trips.filter(tip.isNotNull() & ~isnan(tip)),
        pickup_locations,
        "pulocationid",
        "left_semi",
    )
    max_tips = _aggregate_by_location(
        matching_trips, "dolocationid", F.max(tip).alias("largest_tip"), zones
    )
    zone_tips = max_tips.selectExpr("zone_name AS dropoff_zone", "largest_tip")
    return zone_tips.orderBy(desc("largest_tip"), asc_nulls_last("dropoff_zone")).limit(
        1
    )


def find_least_frequent_pickup_zones(
    trips: DataFrame, zones_csv: str, k: int = 5
) -> DataFrame:
    """Return the ``k`` zones with the fewest pickups. Names come from a CSV lookup read with string columns."""
    lookup = read_lookup(trips.sparkSession, zones_csv)
    zones = lookup.select(
        col("locationid").try_cast("bigint").alias("locationid"), "zone_name"
    )
    by_location = _aggregate_by_location(
        trips, "pulocationid", count("*").alias("pickups"), zones
    )
    zone_totals = by_location.groupBy("zone_name").agg(
        F.sum("pickups").alias("trip_count")
    )
    return top_k(
        zone_totals, [asc("trip_count"), asc_nulls_last("zone_name")], k, "zone_rank"
    )


def get_earliest_trips(yellow_trips: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` trips by pickup time with row numbers, breaking ties deterministically."""
    sort_order = [asc_nulls_last(name) for name in _SAMPLE_COLUMNS]
    return top_k(yellow_trips.select(*_SAMPLE_COLUMNS), sort_order, n, "row_no")


def _aggregate_by_location(
    trips: DataFrame, location_column: str, measure: Column, zones: DataFrame
) -> DataFrame:
    """Aggregate ``measure`` by location and add ``zone_name``, dropping locations missing from the lookup."""
    aggregated = trips.groupBy(col(location_column).alias("locationid")).agg(measure)
    return join_lookup(
        aggregated, zones.select("locationid", "zone_name"), "locationid", "inner"
    )
