"""End-to-end tests for CLI commands, chained as in a scheduled pipeline. Input files and API pages are synthetic."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from fareline.cli import main
from fareline.plans.ingest.expected_sql import BRANDS_BY_PRICE
from fareline.sources.datasets import table_path
from fareline.streaming.expected_sql import ON_TIME_WINDOWS, RIDE_EVENTS
from tests.odd_tables import GREEN_HEADER, YELLOW_HEADER, make_csv_line, make_trip
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    collect_rows,
    collect_values,
    write_lines,
)

FOR_HIRE_HEADER = "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number"


@pytest.fixture
def run(spark, warehouse):
    return lambda *args: main(
        ["--namespace", warehouse.namespace, *map(str, args)], spark
    )


@pytest.fixture
def payments(tmp_path):
    return write_lines(tmp_path / "payments.csv", "id,name", "1,card")


@pytest.fixture
def csv_folder(tmp_path):
    for service, header in (("yellow", YELLOW_HEADER), ("green", GREEN_HEADER)):
        write_lines(
            tmp_path / f"{service}_tripdata_2021-01.csv",
            header,
            make_csv_line(header),
            make_csv_line(header),
        )
    write_lines(
        tmp_path / "fhv_tripdata_2021-01.csv",
        FOR_HIRE_HEADER,
        "B1,2021-01-01 00:00:00,,,,,",
    )
    return tmp_path


def test_builds_star_schema_from_csv_and_exits_nonzero_on_violations(
    run, warehouse, csv_folder, payments
):
    assert run("convert", csv_folder, csv_folder / "parquet") == 0
    zone_lines = (
        "id,borough,zone,service",
        "58,Fenlow,Fenlow North,Boro",
        "2,Corvane,Quay,Boro",
    )
    assert (
        run("build", write_lines(csv_folder / "zones.csv", *zone_lines), payments) == 0
    )
    mart_df = warehouse.table("fct_monthly_zone_revenue").read()
    assert collect_rows(
        mart_df, "pickup_zone", "service_type", "total_monthly_trips"
    ) == [
        ("Fenlow North", "Green", 1),
        ("Fenlow North", "Yellow", 1),
    ]
    assert (
        run("build", write_lines(csv_folder / "zones.csv", *zone_lines[:2]), payments)
        == 1
    )
    assert [
        run("check-freshness", "--as-of", day) for day in ("2021-01-03", "2021-01-04")
    ] == [0, 1]


def test_build_from_csv_builds_mart_regardless_of_inferred_types(
    run, warehouse, tmp_path, payments
):
    type_mismatches = ({"vendorid": "1.5"}, {"vendorid": "2.0", "total_amount": "1e3"})
    type_mismatches += ({"pickup": "2021-01-05", "total_amount": ".5"},)
    lines = (
        make_csv_line(**overrides)
        for overrides in ({"total_amount": "7.0005"}, *type_mismatches)
    )
    write_lines(tmp_path / "yellow_tripdata_2021-01.csv.gz", YELLOW_HEADER, *lines)
    write_lines(
        tmp_path / "green_tripdata_2021-01.csv", "VendorID,total_amount", "1,2", "x,3"
    )
    zones_path = write_lines(
        tmp_path / "zones.csv", "id,borough,zone,service", "58,Fenlow,Fenlow North,Boro"
    )
    assert (
        run("build-from-csv", tmp_path, tmp_path / "parquet", zones_path, payments) == 1
    )
    mart_df = warehouse.table("fct_monthly_zone_revenue").read()
    assert collect_rows(
        mart_df,
        "pickup_zone",
        "revenue_month",
        "total_monthly_trips",
        "revenue_monthly_total_amount",
    ) == [
        ("Fenlow North", date(2021, 1, 1), 2, Decimal("7.001")),
        ("Fenlow North", None, 1, Decimal("0.5")),
        ("Unknown Zone", None, 1, Decimal(2)),
    ]


def test_months_are_loaded_and_backfilled(run, warehouse, csv_folder, capsys):
    assert run("load-month", csv_folder, "yellow", 2021, 1, "--in-place") == 0
    assert run("backfill", csv_folder, "2021-01", "2021-02") == 0
    assert "green_tripdata_2021-01.csv" in capsys.readouterr().out
    assert [
        warehouse.table(name).read().count() for name in ("yellow_trips", "green_trips")
    ] == [2, 2]


def test_builds_and_validates_report_for_date_range(run, warehouse, tmp_path, payments):
    pq.write_table(
        make_arrow_table("yellow_tripdata", [make_trip("2022-01-10")]),
        tmp_path / "yellow_tripdata_2022-01.parquet",
    )
    assert run("report", tmp_path, payments, "2022-01-01", "2022-02-01") == 0
    assert run("check-report", "2022-01-01", "2022-02-01") == 0
    assert collect_values(
        warehouse.table("trips_report").read(), "payment_type_name"
    ) == ["card"]


def test_streaming_job_consumes_published_trips(run, warehouse, tmp_path):
    pq.write_table(
        make_arrow_table("yellow_tripdata", [make_trip("2022-01-10")] * 2),
        tmp_path / "trips.parquet",
    )
    assert run("publish", tmp_path / "trips.parquet", tmp_path / "topic", "yellow") == 0
    assert run("stream", tmp_path / "topic", tmp_path / "progress", "zone-revenue") == 0
    assert collect_values(warehouse.table("zone_revenue").read(), "num_trips") == [2]


def test_streaming_job_writes_to_database_unless_warehouse_is_required(
    run, database, tmp_path, odd_dir
):
    stream_args = (
        "stream",
        table_path(odd_dir, "ride_messages"),
        tmp_path / "progress",
    )
    assert run(*stream_args, "ride-events", "--database", database.url) == 0
    assert_matches_sql(
        database.read("ride_events").drop("delivery"), RIDE_EVENTS, odd_dir
    )
    with pytest.raises(SystemExit):
        run(*stream_args, "final-windows", "--database", database.url)


def test_closes_remaining_windows_at_end_of_input(run, warehouse, tmp_path, odd_dir):
    assert (
        run(
            "stream",
            table_path(odd_dir, "ride_messages"),
            tmp_path / "progress",
            "final-windows",
        )
        == 0
    )
    assert run("close-windows") == 0
    assert_matches_sql(
        warehouse.table("final_windows").read().drop("window_date"),
        ON_TIME_WINDOWS,
        odd_dir,
    )


def test_ranks_brands_by_price(run, warehouse, tmp_path, odd_dir):
    assert (
        run(
            "rank-brands",
            table_path(odd_dir, "product_documents"),
            tmp_path / "products",
        )
        == 0
    )
    assert_matches_sql(warehouse.table("brand_prices").read(), BRANDS_BY_PRICE, odd_dir)


def test_load_api_and_load_database_populate_tables(
    run, warehouse, database, tmp_path, odd_dir
):
    write_lines(tmp_path / "1.json", '[{"Tip_Amt": 2}]')
    assert run("load-api", f"{tmp_path.as_uri()}/{{page}}.json") == 0
    assert collect_values(warehouse.table("rides").read(), "tip_amt") == [2]

    zones_path = write_lines(
        tmp_path / "zones.csv", "id,borough,zone,service", "1,a,b,c"
    )
    assert (
        run(
            "load-database",
            database.url,
            table_path(odd_dir, "green_tripdata"),
            zones_path,
        )
        == 0
    )
    assert database.count("zones") == 1


def test_embeds_documents_and_answers_questions(run, warehouse, odd_dir):
    assert run("embed", table_path(odd_dir, "documents")) == 0
    assert (
        run("ask", table_path(odd_dir, "benchmark"), table_path(odd_dir, "documents"))
        == 0
    )
    assert (
        warehouse.table("answers").read().filter("answer LIKE '%ninety days%'").count()
        == 1
    )
