"""Run the analytical queries, estimates and duration model on the raw trips in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareline.functions.times import DateTimeLike, as_datetime, timestamp_ntz_literal
from fareline.operators.sql_views import sql_over_views
from fareline.plans.analytics import duration_model, estimates, questions
from fareline.sources.datasets import read_table
from fareline.warehouse import Warehouse

DAY_COUNT_SQL = """
    SELECT count(*) AS trip_count FROM yellow_trips
    WHERE tpep_pickup_datetime >= CAST(:day AS TIMESTAMP_NTZ)
      AND tpep_pickup_datetime < CAST(date_add(:day, 1) AS TIMESTAMP_NTZ)"""


def short_trip_count(
    spark: SparkSession,
    data_dir: str,
    start: DateTimeLike = "2025-11-01",
    end: DateTimeLike = "2025-12-01",
    max_miles: float = 1,
) -> DataFrame:
    """Count green trips of at most ``max_miles`` picked up in ``[start, end)``."""
    return questions.count_short_trips(
        _read_trips(spark, data_dir, "green"), start, end, max_miles
    )


def longest_trip_day(
    spark: SparkSession, data_dir: str, below_miles: float = 100
) -> DataFrame:
    """Return the pickup day and distance of the longest green trip under ``below_miles``."""
    return questions.find_longest_distance_trip(
        _read_trips(spark, data_dir, "green"), below_miles
    )


def top_zone_on_day(
    spark: SparkSession, data_dir: str, day: DateTimeLike = "2025-11-18"
) -> DataFrame:
    """Return the pickup zone with the highest total amount from green trips on ``day``."""
    return questions.find_top_revenue_zone(
        _read_trips(spark, data_dir, "green"), _read_zones(spark, data_dir), day
    )


def largest_tip_dropoff(
    spark: SparkSession, data_dir: str, pickup_zone: str = "Fenlow North"
) -> DataFrame:
    """Return the dropoff zone with the largest single tip among green trips from ``pickup_zone``."""
    return questions.find_largest_tip_dropoff(
        _read_trips(spark, data_dir, "green"), _read_zones(spark, data_dir), pickup_zone
    )


def zero_fare_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow trips with a fare of zero."""
    return questions.count_zero_fare_trips(_read_trips(spark, data_dir, "yellow"))


def trips_on_day(
    spark: SparkSession,
    data_dir: str,
    day: DateTimeLike = "2025-11-15",
    sql: str = DAY_COUNT_SQL,
) -> DataFrame:
    """Run SQL over the view ``yellow_trips`` with the parameter ``:day``; by default, count that day's trips."""
    views = {"yellow_trips": _read_trips(spark, data_dir, "yellow")}
    return sql_over_views(spark, sql, views, {"day": as_datetime(day).date()})


def longest_trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum yellow trip duration in hours, rounded to two decimal places."""
    return questions.get_max_trip_duration(_read_trips(spark, data_dir, "yellow"))


def first_trips_by_pickup(
    spark: SparkSession,
    data_dir: str,
    month: DateTimeLike = "2025-11-01",
    n: int = 1000,
) -> DataFrame:
    """Return the earliest ``n`` yellow trips of a monthly file, as a deterministic sample to publish to a topic."""
    monthly_trips = _read_trips(spark, data_dir, "yellow").filter(
        col("file_month") == as_datetime(month).date()
    )
    return questions.get_earliest_trips(monthly_trips, n)


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and estimate the distinct pickup zones and routes per service and month."""
    return estimates.estimate_distinct_routes(
        {
            service: _read_trips(spark, data_dir, service)
            for service in estimates.PICKUP_TIME_COLUMNS
        }
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow trips and estimate the p50, p90 and p99 duration per pickup zone."""
    return estimates.estimate_duration_quantiles(_read_trips(spark, data_dir, "yellow"))


def zone_flow_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each zone's PageRank over the pickup-to-dropoff graph of yellow and green trips."""
    raw_tables = [
        _read_trips(spark, data_dir, service) for service in ("yellow", "green")
    ]
    return estimates.compute_zone_pagerank(
        raw_tables, _read_zones(spark, data_dir), damping
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, split: DateTimeLike = "2025-01-01"
) -> DataFrame:
    """Train the duration model on yellow trips picked up before ``split`` and score the remaining trips."""
    trips = duration_model.filter_plausible_trips(
        _read_trips(spark, data_dir, "yellow")
    )
    is_training = col("pickup_datetime") < timestamp_ntz_literal(split)
    model = Warehouse.scratch(spark).store(
        "duration_model", duration_model.train(trips.filter(is_training))
    )
    return duration_model.predict(trips.filter(~is_training), model)


def _read_trips(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    return read_table(spark, data_dir, f"{service}_tripdata")


def _read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")
