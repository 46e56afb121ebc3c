"""Batch reports over the streaming jobs' output tables and source topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
)

from fareline.operators.dedup import keep_first
from fareline.operators.lateness import with_lag
from fareline.operators.ranking import top_k
from fareline.operators.tallies import aggregate_to_rows
from fareline.storage import materialize


def summarize_windows(zone_revenue_df: DataFrame) -> DataFrame:
    """Return the active zone count, trip count and revenue per window, ordered by window start."""
    totals_df = zone_revenue_df.groupBy("window_start").agg(
        count("*").alias("locations"),
        F.sum("num_trips").alias("total_trips"),
        F.round(F.sum("total_revenue"), 2).alias("revenue"),
    )
    return totals_df.orderBy("window_start")


def top_k_by_trip_count(zone_windows_df: DataFrame, k: int, rank_col: str) -> DataFrame:
    """Return the top ``k`` zone windows or sessions by trip count, breaking ties by earliest start."""
    order_by = [desc("num_trips"), asc("window_start"), asc_nulls_last("pulocationid")]
    return top_k(zone_windows_df, order_by, k, rank_col)


def get_top_tip_hours(hourly_tips_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hours by total tips rounded to the cent, breaking ties by earliest start."""
    rounded_df = hourly_tips_df.select(
        "window_start", F.round("total_tip", 2).alias("total_tip")
    )
    return top_k(
        rounded_df, [desc_nulls_last("total_tip"), asc("window_start")], k, "hour_rank"
    )


def get_peak_window_per_zone(sliding_demand_df: DataFrame) -> DataFrame:
    """Return the window with the most trips for each zone, breaking ties by earliest start."""
    windows_df = sliding_demand_df.select(
        "pulocationid", "window_start", "window_end", "num_trips"
    )
    return keep_first(windows_df, ["pulocationid"], [desc("num_trips")])


def count_late_rides(events_df: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Count the decoded messages that would be late under each watermark delay, given in seconds."""
    # Computing the lag takes two passes, so materialize the events to avoid decoding the messages twice.
    event_times_df = materialize(events_df.select("msg_offset", "event_time"), "events")
    row_specs = (
        {
            "delay_seconds": lit(delay),
            "late_rides": count_if(col("lag_seconds") > delay),
            "total_rides": count("*"),
        }
        for delay in delays
    )
    return aggregate_to_rows(with_lag(event_times_df, "event_time"), row_specs)
