"""Tests for incremental loads: merge results, preservation of unaffected data, and retries after a crash."""

import pytest

from fareline.operators.frames import create_literal_df
from fareline.warehouse import DatePartition, Warehouse
from fareline.warehouse.merges import (
    delete_insert,
    insert_new,
    load_incremental,
    replace_interval,
    upsert,
)
from tests.support import (
    crash_after_each_write,
    parse_time,
    collect_rows,
    collect_values,
)

BY_DAY = DatePartition("day", "time")
STORED_ROWS = [
    (1, "01 10:00", "a"),
    (2, "02 10:00", "b"),
    (2, "02 23:00", "c"),
    (3, "03 10:00", "d"),
    (None, None, "e"),
]

parametrize_partitioning = pytest.mark.parametrize(
    "partition_by", [None, BY_DAY], ids=["plain", "partitioned"]
)


def trips(spark, *rows):
    parsed_rows = [
        (key, time and parse_time(f"2022-01-{time}"), note) for key, time, note in rows
    ]
    return create_literal_df(
        spark, parsed_rows, "id INT, time TIMESTAMP_NTZ, note STRING"
    )


def create_trips_table(spark, partition_by=BY_DAY):
    return (
        Warehouse.scratch(spark)
        .table("trips", partition_by)
        .replace(trips(spark, *STORED_ROWS))
    )


def notes(table):
    return "".join(collect_values(table.read(), "note"))


def test_insert_new_keeps_duplicates_within_batch_and_is_idempotent(spark):
    table = create_trips_table(spark)
    batch = trips(
        spark, (1, "05", "x"), (7, "05", "y"), (7, "05", "y"), (None, None, "z")
    )
    assert collect_values(insert_new(table, batch, "id"), "note") == ["y", "y"]
    assert insert_new(table, batch, "id").count() == 0
    assert notes(table) == "abcdeyy"


def test_insert_new_keeps_only_first_source_per_key(spark, warehouse):
    table = warehouse.table("trips")
    batch = trips(spark, (1, None, "b"), (1, None, "a"), (1, None, "a"), (2, None, "b"))
    insert_new(table, batch, "id", source="note")
    assert collect_rows(table.read(), "id", "note") == [(1, "a"), (1, "a"), (2, "b")]


@parametrize_partitioning
def test_upsert_moves_key_between_partitions(spark, partition_by):
    batch = trips(
        spark, (1, "04", "y"), (1, "04", "x"), (None, "04", "z"), (9, None, "n")
    )
    assert (
        notes(upsert(create_trips_table(spark, partition_by), batch, ["id"]))
        == "bcdnxz"
    )


@parametrize_partitioning
def test_delete_insert_replaces_all_rows_with_matching_key(spark, partition_by):
    batch = trips(spark, (2, "02", "x"), (2, "02", "x"))
    assert (
        notes(delete_insert(create_trips_table(spark, partition_by), batch, ["id"]))
        == "adexx"
    )
    assert (
        notes(
            delete_insert(
                create_trips_table(spark, partition_by), batch.limit(0), ["id"]
            )
        )
        == "abcde"
    )


@pytest.mark.parametrize(
    "partition_by", [None, BY_DAY, "id"], ids=["plain", "by day", "by another column"]
)
def test_replace_interval_preserves_rows_outside_interval_and_can_clear_a_day(
    spark, partition_by
):
    table = create_trips_table(spark, partition_by)
    batch = trips(spark, (4, "02 11:00", "x"), (4, "02 12:00", "outside"))
    assert (
        notes(
            replace_interval(
                table, batch, "time", "2022-01-01 10:00", "2022-01-02 12:00"
            )
        )
        == "cdex"
    )
    assert (
        notes(
            replace_interval(table, batch.limit(0), "time", "2022-01-02", "2022-01-03")
        )
        == "de"
    )


def test_replace_interval_rejects_empty_interval(spark, warehouse):
    with pytest.raises(ValueError, match="is empty"):
        replace_interval(
            warehouse.table("trips"), trips(spark), "time", "2022-01-02", "2022-01-02"
        )


@parametrize_partitioning
def test_incremental_load_skips_late_arriving_rows_until_full_refresh(
    spark, partition_by
):
    table = create_trips_table(spark, partition_by)
    batch = trips(
        spark,
        (4, "03 09:59", "x"),
        (5, "03 10:00", "y"),
        (6, "03 10:01", "z"),
        (7, None, "n"),
    )
    batch_with_fee = batch.selectExpr("*", "0.5D AS fee")
    assert (
        notes(load_incremental(table, batch_with_fee, ["id", "time"], "time"))
        == "abcdez"
    )
    assert collect_values(table.read(), "fee") == [0.5] + [None] * 5
    assert (
        notes(
            load_incremental(
                table, batch_with_fee, ["id", "time"], "time", full_refresh=True
            )
        )
        == "nxyz"
    )


def test_incremental_load_accepts_all_rows_when_watermark_is_null(spark, warehouse):
    table = load_incremental(
        warehouse.table("trips", BY_DAY), trips(spark, (1, None, "a")), ["id"], "time"
    )
    assert (
        notes(
            load_incremental(
                table, trips(spark, (1, None, "b"), (2, "01", "c")), ["id"], "time"
            )
        )
        == "bc"
    )


def test_incremental_load_finds_watermark_when_latest_partition_is_empty(spark):
    table = replace_interval(
        create_trips_table(spark), trips(spark), "time", "2022-01-03", "2022-01-04"
    )
    batch = trips(spark, (4, "02 22:59", "x"), (5, "02 23:01", "y"))
    assert notes(load_incremental(table, batch, ["id", "time"], "time")) == "abcey"


LOAD_CASES = {
    "insert": (lambda table, batch: insert_new(table, batch, "id"), "abcdey"),
    "upsert": (lambda table, batch: upsert(table, batch, ["id"]), "adexy"),
    "interval": (
        lambda table, batch: replace_interval(
            table, batch, "time", "2022-01-02", "2022-01-06"
        ),
        "aexy",
    ),
    "incremental": (
        lambda table, batch: load_incremental(table, batch, ["id", "time"], "time"),
        "abcdexy",
    ),
}


@pytest.mark.parametrize(("load", "expected"), LOAD_CASES.values(), ids=LOAD_CASES)
def test_load_can_be_retried_after_crash_at_any_step(spark, load, expected):
    batch = trips(spark, (2, "03 12:00", "x"), (8, "05", "y"))
    for table in crash_after_each_write(
        lambda: create_trips_table(spark), lambda table: load(table, batch)
    ):
        assert notes(table) == expected


@pytest.mark.parametrize(
    "load", [load for load, _ in LOAD_CASES.values()], ids=LOAD_CASES
)
def test_load_does_not_rewrite_unaffected_partitions(spark, load):
    table = create_trips_table(spark)
    first_day_files = [
        file for file in table.scan().inputFiles() if "2022-01-01" in file
    ]
    load(table, trips(spark, (2, "03 12:00", "x")))
    assert [
        file for file in table.scan().inputFiles() if "2022-01-01" in file
    ] == first_day_files


def test_initial_incremental_load_can_be_retried_after_crash(spark):
    def load(table):
        load_incremental(table, trips(spark, *STORED_ROWS), ["id", "time"], "time")

    for table in crash_after_each_write(
        lambda: Warehouse.scratch(spark).table("trips", BY_DAY), load
    ):
        assert notes(table) == "abcde"


@pytest.mark.parametrize("name", ["insert", "incremental"])
def test_load_does_not_commit_orphaned_files_from_killed_write(spark, name):
    (load, expected), table = LOAD_CASES[name], create_trips_table(spark)
    batch = trips(spark, (2, "03 12:00", "x"), (8, "05", "y"))
    # A completed task of an uncommitted job leaves its output in _temporary, where any later append would commit it.
    data_dir = table.scan().inputFiles()[0].partition("/day=")[0]
    batch.filter("id = 8").write.parquet(
        f"{data_dir}/_temporary/0/task_0_0000_m_000000/day=2022-01-05"
    )
    load(table, batch)
    assert notes(table) == expected
