"""Predict trip duration from distance, pickup and dropoff zones, and pickup time.

The model is a linear regression of log duration on log distance, plus one offset each for the distance band,
the hour and the two zones. Each offset therefore has a multiplicative effect on duration. Training collects the
sufficient statistics per feature level in one aggregation, and the model is a small table of coefficients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    expr,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    posexplode,
    weekday,
    when,
)

from fareline.functions.times import date_of, seconds_between
from fareline.operators.joins import join_lookup

SHORTEST_MINUTES, LONGEST_MINUTES = 1.0, 180.0
MAX_TRIP_MILES = 100

# Pseudo-count of zero-residual trips added to each level, which shrinks the offsets of rare levels towards zero.
_PRIOR_TRIPS = 20
_BASELINE_FEATURE = "line"


def filter_plausible_trips(yellow_trips: DataFrame) -> DataFrame:
    """Return the model inputs and ``actual_minutes`` for trips with a plausible distance and duration."""
    pickup = col("tpep_pickup_datetime")
    distance = col("trip_distance")
    minutes = seconds_between(pickup, col("tpep_dropoff_datetime")) / 60
    is_plausible = (
        (distance > 0)
        & (distance < MAX_TRIP_MILES)
        & minutes.between(SHORTEST_MINUTES, LONGEST_MINUTES)
    )
    return yellow_trips.filter(is_plausible).select(
        pickup.alias("pickup_datetime"),
        "pulocationid",
        "dolocationid",
        distance,
        minutes.alias("actual_minutes"),
    )


def train(trips: DataFrame) -> DataFrame:
    """Fit the model on plausible trips, returning an ``offset`` and a ``slope`` per ``feature`` and ``level``."""
    features = _features()
    samples = trips.withColumns({"x": _log_distance(), "y": log("actual_minutes")})
    terms = {"n": "1", "x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    level_stats = (
        samples.select(
            "x", "y", posexplode(array(*features.values())).alias("feature_no", "level")
        )
        .groupBy("feature_no", "level")
        .agg(
            *(
                F.sum(expr(term)).cast("double").alias(name)
                for name, term in terms.items()
            )
        )
    )

    # Each trip has exactly one level per feature, so summing over a feature gives the global least-squares sums.
    n, x, y, xx, xy = (
        F.sum(name).over(Window.partitionBy("feature_no")) for name in terms
    )
    slope = when(
        xx / n - (x / n) ** 2 > 1e-9, (n * xy - x * y) / (n * xx - x * x)
    ).otherwise(0.0)
    intercept = (y - slope * x) / n
    residual = (col("y") - intercept * col("n") - slope * col("x")) / (
        col("n") + _PRIOR_TRIPS
    )

    feature = lit(list(features))[col("feature_no")]
    return level_stats.select(
        feature.alias("feature"),
        "level",
        when(feature == _BASELINE_FEATURE, intercept)
        .otherwise(residual)
        .alias("offset"),
        when(feature == _BASELINE_FEATURE, slope).otherwise(0.0).alias("slope"),
    )


def predict(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_minutes``, clamped to the plausible range. A model trained on no trips yields no rows."""
    scored = trips.withColumn("_log_minutes", lit(0.0))
    for feature, level in _features().items():
        coefficients = model.filter(col("feature") == feature).select(
            "level", "offset", "slope"
        )
        joined = join_lookup(
            scored.withColumn("level", level),
            coefficients,
            "level",
            "inner" if feature == _BASELINE_FEATURE else "left",
        )
        contribution = coalesce(
            col("offset") + col("slope") * _log_distance(), lit(0.0)
        )
        scored = joined.withColumn(
            "_log_minutes", col("_log_minutes") + contribution
        ).drop(*coefficients.columns)
    minutes = least(
        greatest(exp("_log_minutes"), lit(SHORTEST_MINUTES)), lit(LONGEST_MINUTES)
    )
    return scored.select(*trips.columns, minutes.alias("predicted_minutes"))


def _log_distance() -> Column:
    return log1p("trip_distance")


def _features() -> dict[str, Column]:
    """Map each feature to the expression for its level. The baseline has a single level shared by all trips."""
    pickup = col("pickup_datetime")
    is_weekend = (weekday(date_of(pickup)) >= 5).cast("int")
    levels = {
        _BASELINE_FEATURE: lit(0),
        "distance_band": floor(5 * _log_distance()),
        "hour": hour(pickup) + 24 * is_weekend,
        "origin": col("pulocationid"),
        "destination": col("dolocationid"),
    }
    return {feature: level.cast("bigint") for feature, level in levels.items()}
