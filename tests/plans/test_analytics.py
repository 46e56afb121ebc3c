"""Tests for analytical queries on raw trips, approximate aggregates and the duration model."""

import math
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from fareline.plans.analytics import duration_model, expected_sql, queries, questions
from fareline.plans.analytics.estimates import PICKUP_TIME_COLUMNS
from fareline.sources.datasets import read_table
from tests.odd_tables import make_trip, write_tables
from tests.support import (
    parametrize_queries,
    get_physical_plan,
    collect_rows,
    fetch_duckdb_rows,
    make_table_df,
    write_lines,
)


@parametrize_queries(
    (queries.short_trip_count, expected_sql.SHORT_TRIP_COUNT),
    (queries.longest_trip_day, expected_sql.LONGEST_TRIP_DAY),
    (queries.top_zone_on_day, expected_sql.TOP_ZONE_ON_DAY),
    (queries.largest_tip_dropoff, expected_sql.LARGEST_TIP_DROPOFF),
    (queries.zero_fare_count, expected_sql.ZERO_FARE_COUNT),
    (queries.trips_on_day, expected_sql.TRIPS_ON_DAY),
    (queries.longest_trip_hours, expected_sql.LONGEST_TRIP_HOURS),
    (queries.first_trips_by_pickup, expected_sql.FIRST_TRIPS),
)
def test_query_matches_reference_sql(compare_on_all_folders, query, sql):
    compare_on_all_folders(query, sql)


def test_query_prunes_columns_and_pushes_down_filter(spark, generated_dir):
    plan = get_physical_plan(queries.short_trip_count(spark, generated_dir))
    assert (
        "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,trip_distance:double>"
        in plan
    )
    assert "LessThanOrEqual(trip_distance,1.0)" in plan


def test_least_frequent_zones_match_string_ids_numerically(spark, tmp_path):
    zones_csv = write_lines(
        tmp_path / "zones.csv",
        "LocationID,zone_name",
        "01,Twin",
        "2,Twin",
        "3,",
        "4,Z",
        "5,A",
        "x,B",
    )
    trips_df = make_table_df(
        spark,
        "yellow_tripdata",
        [make_trip(None, pulocationid=zone) for zone in (1, 2, 3, 4, 9, None)],
    )
    assert collect_rows(
        questions.find_least_frequent_pickup_zones(trips_df, zones_csv)
    ) == [(1, "Z", 1), (2, None, 1), (3, "Twin", 2)]


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{service}', date_trunc('month', {pickup})::DATE, count(*), count(DISTINCT pulocationid),
            count(DISTINCT pulocationid || '>' || dolocationid)
        FROM {service}_tripdata WHERE {pickup} IS NOT NULL GROUP BY 2"""
        for service, pickup in PICKUP_TIME_COLUMNS.items()
    )
    estimates = collect_rows(queries.approx_distinct_routes(spark, data_dir))
    for approx_row, exact_row in zip(
        estimates, fetch_duckdb_rows(exact_sql, data_dir), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.03)


def test_approx_duration_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_sql = """SELECT pulocationid, list(epoch(tpep_dropoff_datetime - tpep_pickup_datetime)) FROM yellow_tripdata
        WHERE tpep_dropoff_datetime > tpep_pickup_datetime GROUP BY 1"""
    estimates = collect_rows(queries.approx_duration_quantiles(spark, data_dir))
    for (zone, count, *quantiles), (expected_zone, durations) in zip(
        estimates, fetch_duckdb_rows(exact_sql, data_dir), strict=True
    ):
        assert (zone, count) == (expected_zone, len(durations))
        for level, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in durations
            assert sum(value < estimate for value in durations) / count <= level + 0.005
            assert (
                sum(value <= estimate for value in durations) / count >= level - 0.005
            )


def test_zone_flow_shares_are_stationary(spark, data_dir):
    shares = {
        zone: share
        for zone, _, share in collect_rows(queries.zone_flow_rank(spark, data_dir))
    }
    transitions = fetch_duckdb_rows(
        """SELECT pulocationid, dolocationid, count(*) / sum(count(*)) OVER (PARTITION BY pulocationid)
        FROM (FROM yellow_tripdata UNION ALL BY NAME FROM green_tripdata)
        WHERE pulocationid IN (SELECT locationid FROM taxi_zones)
            AND dolocationid IN (SELECT locationid FROM taxi_zones)
        GROUP BY 1, 2""",
        data_dir,
    )
    inflow = dict.fromkeys(shares, 0.0)
    for origin, destination, probability in transitions:
        inflow[destination] += 0.85 * shares[origin] * probability
    assert [(zone,) for zone in shares] == fetch_duckdb_rows(
        "SELECT locationid FROM taxi_zones", data_dir
    )
    teleport_mass = 1 - sum(inflow.values())
    assert shares == pytest.approx(
        {zone: share + teleport_mass / len(shares) for zone, share in inflow.items()}
    )


def test_duration_model_beats_median_baseline_on_holdout(spark, generated_dir):
    trips_df = duration_model.filter_plausible_trips(
        read_table(spark, generated_dir, "yellow_tripdata")
    )
    median = (
        trips_df.filter(year("pickup_datetime") < 2025)
        .agg(F.median("actual_minutes"))
        .first()[0]
    )
    holdout_rows = collect_rows(
        queries.trip_duration_model(spark, generated_dir),
        "actual_minutes",
        "predicted_minutes",
    )
    assert len(holdout_rows) == trips_df.filter(year("pickup_datetime") >= 2025).count()
    mae = statistics.fmean(
        abs(actual - predicted) for actual, predicted in holdout_rows
    )
    assert mae < 0.5 * statistics.fmean(
        abs(actual - median) for actual, _ in holdout_rows
    )


def test_duration_model_trains_only_on_trips_before_cutoff(spark, tmp_path):
    training_trips = [
        make_trip("2024-01-01", 3 * (1 + miles), trip_distance=float(miles))
        for miles in (1, 3, 7)
    ]
    holdout_trips = [
        make_trip("2025-01-01", minutes, trip_distance=4.0, pulocationid=None)
        for minutes in (1, 180, 181)
    ]
    predictions_df = queries.trip_duration_model(
        spark,
        write_tables(
            str(tmp_path), {"yellow_tripdata": training_trips + holdout_trips}
        ),
    )
    minutes = collect_rows(predictions_df, "actual_minutes", "predicted_minutes")
    assert minutes == [(1, pytest.approx(15)), (180, pytest.approx(15))]


@pytest.mark.parametrize(("training_trips", "predictions"), [(0, 0), (1, 1), (2, 1)])
def test_duration_model_handles_empty_or_tiny_training_set(
    spark, tmp_path, training_trips, predictions
):
    trips = [make_trip("2024-01-01")] * training_trips + [
        make_trip("2025-01-01", trip_distance=99.0)
    ]
    prediction_rows = queries.trip_duration_model(
        spark, write_tables(str(tmp_path), {"yellow_tripdata": trips})
    ).collect()
    assert [math.isclose(row.predicted_minutes, 10) for row in prediction_rows] == [
        True
    ] * predictions
