"""Approximate trip statistics: distinct route counts, duration quantiles and zone PageRank.

The sketches have a fixed size and are built before the shuffle, so skewed months or zones add no extra cost.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from fareline.functions.times import month_of, seconds_between
from fareline.operators.joins import join_lookup
from fareline.operators.random_walk import compute_stationary_distribution
from fareline.operators.unions import union_all

PICKUP_TIME_COLUMNS = {
    "yellow": "tpep_pickup_datetime",
    "green": "lpep_pickup_datetime",
    "fhv": "pickup_datetime",
}

# Theta sketches of 2^14 entries are exact up to that cardinality, with a standard error of 0.8% above it.
_SKETCH_SIZE_LOG = 14
# A quantile's rank error is at most its group's trip count divided by this value.
_QUANTILE_ACCURACY = 1000
_PERCENTILES = (50, 90, 99)


def estimate_distinct_routes(trips_by_service: Mapping[str, DataFrame]) -> DataFrame:
    """Count raw trips and estimate the distinct pickup zones and routes per service and month."""
    origin = col("pulocationid")
    destination = col("dolocationid")

    def normalize_trips(service: str, trips: DataFrame) -> DataFrame:
        pickup = col(PICKUP_TIME_COLUMNS[service])
        return trips.filter(pickup.isNotNull()).select(
            lit(service).alias("service"),
            month_of(pickup).alias("pickup_month"),
            origin,
            destination,
        )

    route_hash = when(
        origin.isNotNull() & destination.isNotNull(), xxhash64(origin, destination)
    )
    by_service_month = union_all(
        normalize_trips(service, trips) for service, trips in trips_by_service.items()
    ).groupBy("service", "pickup_month")
    return by_service_month.agg(
        count("*").alias("trip_count"),
        _distinct_estimate(origin).alias("pickup_zones"),
        _distinct_estimate(route_hash).alias("routes"),
    )


def estimate_duration_quantiles(yellow_trips: DataFrame) -> DataFrame:
    """Count trips and estimate the p50, p90 and p99 duration per pickup zone."""
    pickup = col("tpep_pickup_datetime")
    dropoff = col("tpep_dropoff_datetime")
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    quantiles = percentile_approx(
        seconds_between(pickup, dropoff), probabilities, _QUANTILE_ACCURACY
    )
    quantile_columns = (
        quantiles[index].alias(f"p{percentile}_seconds")
        for index, percentile in enumerate(_PERCENTILES)
    )
    return (
        yellow_trips.filter(dropoff > pickup)
        .groupBy("pulocationid")
        .agg(count("*").alias("trip_count"), *quantile_columns)
    )


def compute_zone_pagerank(
    raw_tables: Iterable[DataFrame], zones: DataFrame, damping: float
) -> DataFrame:
    """Compute each zone's PageRank with the given damping factor, treating trips as pickup-to-dropoff edges."""
    nodes = zones.selectExpr("locationid AS node", "zone_name")
    edges = union_all(
        trips.selectExpr("pulocationid AS source", "dolocationid AS target")
        for trips in raw_tables
    )
    zone_ranks = join_lookup(
        nodes, compute_stationary_distribution(nodes, edges, damping), "node"
    )
    return zone_ranks.selectExpr(
        "node AS location_id", "zone_name", "share AS flow_share"
    )


def _distinct_estimate(value: Column) -> Column:
    return theta_sketch_estimate(theta_sketch_agg(value, _SKETCH_SIZE_LOG))
