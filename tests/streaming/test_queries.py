"""Tests for the output tables of streaming jobs after a topic is fully consumed."""

import json

import pytest

from fareline.streaming import expected_sql, queries
from tests.support import parametrize_queries, in_order, collect_rows, fetch_duckdb_rows


@parametrize_queries(
    (queries.stream_pass_through, expected_sql.RIDE_EVENTS),
    (queries.stream_validate_rides, expected_sql.QUARANTINED_MESSAGES),
    (queries.stream_long_trip_count, expected_sql.LONG_TRIP_COUNT),
    (queries.stream_hourly_zone_revenue, expected_sql.HOURLY_ZONE_REVENUE),
    (queries.stream_sliding_demand, expected_sql.SLIDING_DEMAND),
    (queries.stream_drop_late_rides, expected_sql.ON_TIME_WINDOWS),
    (queries.stream_five_minute_zone_counts, expected_sql.FIVE_MINUTE_ZONE_COUNTS),
    (queries.stream_zone_sessions, expected_sql.ZONE_SESSIONS),
    (queries.stream_hourly_tips, expected_sql.HOURLY_TIPS),
    (queries.stream_green_results_to_database, expected_sql.GREEN_RESULTS),
    (queries.stream_replay_green_trips, expected_sql.REPLAYED_HOURLY_TIPS),
    (queries.stream_fan_out, expected_sql.CONSUMER_TOTALS),
    (queries.summarize_revenue_windows, expected_sql.HOURLY_SUMMARY),
    (queries.busiest_zone_windows, expected_sql.BUSIEST_ZONE_WINDOWS),
    (queries.longest_sessions, expected_sql.LONGEST_SESSIONS),
    (queries.top_tip_hours, expected_sql.TOP_TIP_HOURS),
    (queries.zone_peak_hours, expected_sql.ZONE_PEAK_HOURS),
    (queries.late_rides_by_delay, expected_sql.LATE_RIDES_BY_DELAY),
)
def test_query_matches_expected_sql(compare_on_all_folders, query, sql):
    compare_on_all_folders(query, sql)


def test_single_batch_drops_no_rides_as_late(spark, data_dir):
    expected_rows = fetch_duckdb_rows(
        f"SELECT * EXCLUDE (total_revenue) FROM ({expected_sql.HOURLY_ZONE_REVENUE})",
        data_dir,
    )
    assert (
        collect_rows(queries.stream_allowed_lateness(spark, data_dir)) == expected_rows
    )


def build_finite_or_null_sql(*columns):
    return ", ".join(
        f"CASE WHEN isfinite({column}) THEN {column} END" for column in columns
    )


YELLOW_VALUES_SQL = f"""
SELECT pulocationid, dolocationid, {build_finite_or_null_sql("trip_distance", "total_amount")},
    floor(epoch_us(tpep_pickup_datetime) / 1000)::BIGINT
FROM yellow_tripdata WHERE COLUMNS('pickup_datetime|locationid') IS NOT NULL"""
YELLOW_KEYS = (
    "PULocationID DOLocationID trip_distance total_amount tpep_pickup_datetime"
)

GREEN_VALUES_SQL = f"""
SELECT strftime(COLUMNS('datetime'), '%Y-%m-%dT%H:%M:%S'), pulocationid, dolocationid, ifnull(passenger_count, 0),
    {build_finite_or_null_sql("trip_distance", "tip_amount", "total_amount")}
FROM green_tripdata WHERE COLUMNS('datetime|locationid') IS NOT NULL"""
GREEN_KEYS = """lpep_pickup_datetime lpep_dropoff_datetime PULocationID DOLocationID passenger_count
    trip_distance tip_amount total_amount"""


@pytest.mark.parametrize(
    ("query", "keys", "sql"),
    [
        (queries.publish_yellow_rides, YELLOW_KEYS, YELLOW_VALUES_SQL),
        (queries.publish_green_rides, GREEN_KEYS, GREEN_VALUES_SQL),
    ],
    ids=["yellow", "green"],
)
def test_published_trips_round_trip_through_json_payloads(
    spark, data_dir, query, keys, sql
):
    messages = query(spark, data_dir).collect()
    for payload, *values in messages:
        assert json.loads(payload) == dict(zip(keys.split(), values, strict=True))
    assert in_order(message[1:] for message in messages) == fetch_duckdb_rows(
        sql, data_dir
    )
