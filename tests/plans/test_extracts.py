"""Tests for landing, staging, reporting on and merging repeated extraction runs."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fareline.plans.extracts import expected_sql, intervals, landing, queries
from fareline.plans.extracts.reloads import apply_runs
from fareline.sources.datasets import read_table
from fareline.warehouse.merges import delete_insert, upsert
from tests.odd_tables import as_green, make_trip
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_matches_sql,
    parse_time,
    parametrize_queries,
    collect_rows,
    stopping_after,
    make_table_df,
    collect_values,
)


@parametrize_queries(
    (queries.stage_trip_interval, expected_sql.STAGED_INTERVAL),
    (queries.daily_trips_report, expected_sql.DAILY_REPORT),
    (queries.run_interval_checks, expected_sql.INTERVAL_CHECKS),
    (queries.merge_upsert_extracts, expected_sql.UPSERTED_EXTRACTS),
    (queries.delete_insert_extracts, expected_sql.LATEST_EXTRACTS),
    (queries.replace_time_interval, expected_sql.REPLACED_INTERVALS),
    (queries.extraction_run_changes, expected_sql.CHANGES_BY_RUN),
)
def test_query_matches_reference_sql(compare_on_all_folders, query, sql):
    compare_on_all_folders(query, sql)


@pytest.mark.parametrize(
    ("merge", "sql"),
    [
        (upsert, expected_sql.UPSERTED_EXTRACTS),
        (delete_insert, expected_sql.LATEST_EXTRACTS),
    ],
    ids=["upsert", "delete and insert"],
)
def test_apply_runs_is_idempotent(spark, warehouse, odd_dir, merge, sql):
    table = warehouse.table("trips", landing.BY_PICKUP_MONTH)
    extracts_df = read_table(spark, odd_dir, "trip_extracts")
    for _ in range(2):
        assert_matches_sql(
            apply_runs(table, extracts_df, intervals.EXTRACT_KEY, merge).read(),
            sql,
            odd_dir,
        )


def test_each_run_is_merged_separately_and_reads_only_its_own_files(spark, warehouse):
    runs = [
        {"taxi_type": "yellow", "extracted_at": parse_time(f"{year}-05-01")}
        for year in range(1977, 1963, -1)
    ]
    merged_years, input_files = [], []

    def record_merge(table, df, keys):
        merged_years.append([time.year for time in collect_values(df, "extracted_at")])
        input_files.extend(df.inputFiles())

    apply_runs(
        warehouse.table("trips"),
        make_table_df(spark, "trip_extracts", runs),
        intervals.EXTRACT_KEY,
        record_merge,
    )
    assert merged_years == [[year] for year in range(1964, 1978)]
    assert len(input_files) == len(set(input_files)) == 14


def write_trip_file(source_dir, service, month, *trips):
    table = make_arrow_table(
        f"{service}_tripdata", map(as_green, trips) if service == "green" else trips
    )
    pq.write_table(
        table.drop_columns("file_month"),
        source_dir / f"{service}_tripdata_{month}.parquet",
    )
    return str(source_dir)


@pytest.fixture
def payments(spark, odd_dir):
    return read_table(spark, odd_dir, "payment_lookup")


def test_landing_appends_whole_months_with_lineage(warehouse, tmp_path, caplog):
    write_trip_file(tmp_path, "yellow", "2022-01", make_trip("2021-12-31"))
    write_trip_file(tmp_path, "yellow", "2022-03", make_trip("2022-03-01"))
    source_dir = write_trip_file(
        tmp_path, "green", "2022-02", make_trip("2022-02-28", ratecodeid="R1")
    )

    for run_time in ("2022-05-01", "2022-05-02"):
        landed_df = landing.ingest_months(
            warehouse,
            source_dir,
            ["yellow", "green"],
            "2022-01-15",
            "2022-02-01",
            run_time,
        )
    assert "no yellow file for 2022-02" in caplog.text
    assert collect_rows(
        landed_df,
        "extracted_at",
        "taxi_type",
        "ratecode_id",
        "pickup_datetime",
        "lpep_pickup_datetime",
    ) == [
        (parse_time(run_time), *row)
        for run_time in ("2022-05-01", "2022-05-02")
        for row in (
            ("green", "R1", parse_time("2022-02-28"), parse_time("2022-02-28")),
            ("yellow", "1", parse_time("2021-12-31"), None),
        )
    ]


def test_landing_evolves_schema_and_rejects_ambiguous_columns(warehouse, tmp_path):
    pq.write_table(
        pa.table({"VendorID": [1], "AirportFee": [1.25]}),
        tmp_path / "yellow_tripdata_2022-01.parquet",
    )
    pq.write_table(
        pa.table({"TipAmount": [1], "tip_amount": [2]}),
        tmp_path / "yellow_tripdata_2022-02.parquet",
    )

    def ingest(month):
        return landing.ingest_months(warehouse, str(tmp_path), ["yellow"], month, month)

    assert ingest("2021-12").count() == 0
    assert collect_rows(ingest("2022-01"), "vendor_id", "airport_fee") == [(1, 1.25)]
    with pytest.raises(ValueError, match="tip_amount"):
        ingest("2022-02")


def test_month_with_corrupt_file_is_skipped_and_reported(warehouse, tmp_path, caplog):
    for month in ("2022-01", "2022-02_a", "2022-02_b", "2022-03"):
        source_dir = write_trip_file(
            tmp_path, "yellow", month, make_trip(f"{month[:7]}-10")
        )
    # Intentionally corrupt two files: one has a valid footer but unreadable data, and the other is not Parquet.
    with (tmp_path / "yellow_tripdata_2022-02_b.parquet").open("r+b") as file:
        file.write(b"PAR1" + b"\xff" * 200)
    (tmp_path / "yellow_tripdata_2022-03.parquet").write_text("not found, sorry")

    status_df = landing.land_months(
        warehouse, source_dir, ["yellow"], "2022-01", "2022-04"
    )
    assert collect_rows(
        status_df, "file_month", "status", "rows_landed", "last_pickup"
    ) == [
        (date(2022, 1, 1), "loaded", 1, parse_time("2022-01-10")),
        (date(2022, 2, 1), "unreadable", 0, None),
        (date(2022, 3, 1), "unreadable", 0, None),
        (date(2022, 4, 1), "missing", 0, None),
    ]
    assert "yellow_tripdata_2022-02_b.parquet" in caplog.text
    landed_df = landing.ingest_months(
        warehouse, source_dir, ["yellow"], "2022-03", "2022-03"
    )
    assert collect_values(landed_df, "pickup_datetime") == [parse_time("2022-01-10")]


def test_run_overwrites_only_days_in_its_interval(warehouse, tmp_path, payments):
    def run(start, end, **options):
        report_df = intervals.run_interval(
            warehouse, str(tmp_path), payments, start, end, **options
        ).require_passed()
        return collect_rows(report_df, "trip_date", "trip_count", "total_tips")

    days = [date(2022, 1, 10), date(2022, 1, 20)]
    write_trip_file(
        tmp_path, "yellow", "2022-01", *(make_trip(str(day)) for day in days * 2)
    )
    assert run("2022-01-01", "2022-02-01") == [(days[0], 1, 2.0), (days[1], 1, 2.0)]

    write_trip_file(
        tmp_path,
        "yellow",
        "2022-01",
        *(make_trip(str(day), tip_amount=5.0) for day in days),
    )
    assert run("2022-01-15", "2022-02-01") == [(days[0], 1, 2.0), (days[1], 1, 5.0)]
    assert landing.landing_table(warehouse).read().count() == 6

    assert run("2022-01-01", "2022-01-15", full_refresh=True) == [(days[0], 1, 5.0)]
    assert landing.landing_table(warehouse).read().count() == 2


def test_rerun_recovers_from_crash_and_reports_check_failures(
    warehouse, tmp_path, payments
):
    source_dir = write_trip_file(
        tmp_path, "yellow", "2022-01", make_trip("2022-01-10", trip_distance=-1.0)
    )
    args = (warehouse, source_dir, payments, "2022-01-01", "2022-02-01")
    with pytest.raises(Stopped), stopping_after(5):
        intervals.run_interval(*args)

    result = intervals.run_interval(*args)
    assert collect_values(result.output, "trip_count") == [1]
    assert result.failures == ("non_negative on staged_trips.trip_distance: 1",)
    assert (
        intervals.check_tables(warehouse, "2022-01-01", "2022-02-01").failures
        == result.failures
    )


def test_daily_report_rejects_partial_days(warehouse):
    with pytest.raises(ValueError, match="whole days"):
        intervals.refresh_daily_report(warehouse, "2022-01-01", "2022-01-02 12:00")
