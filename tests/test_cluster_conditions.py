"""Tests for large-cluster conditions: mid-task failures and skewed keys that hold a third of all rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count_distinct, input_file_name

from fareline.operators.joins import anti_join
from fareline.storage import materialize
from fareline.streaming.topics import FolderTopic
from fareline.warehouse.merges import delete_insert, insert_new, upsert
from tests.support import get_physical_plan, collect_rows, collect_values


def fail_first_task_attempt(df):
    """Return the rows unchanged, but fail each task's first attempt after it has emitted all of its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this failure is made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def trips(spark, start, end, note):
    return spark.range(start, end, 1, 2).selectExpr(
        "id", f"'{note}' AS note", "int(id % 3) AS zone"
    )


@pytest.mark.parametrize(
    ("load", "first_new"),
    [
        (lambda table, df: insert_new(table, df, "id"), 20),
        (lambda table, df: upsert(table, df, ["id"]), 10),
        (lambda table, df: delete_insert(table, df, ["id"]), 10),
    ],
    ids=["insert", "upsert", "delete and insert"],
)
def test_merge_writes_rows_exactly_once_despite_task_retries(
    spark, warehouse, load, first_new
):
    table = warehouse.table("trips", "zone").replace(
        fail_first_task_attempt(trips(spark, 0, 20, "old")), clustered=True
    )
    load(table, fail_first_task_attempt(trips(spark, 10, 30, "new")))
    assert collect_rows(table.read(), "id", "note") == [
        (key, "old" if key < first_new else "new") for key in range(30)
    ]


def test_database_load_writes_rows_exactly_once_despite_task_retries(spark, database):
    assert (
        database.replace(fail_first_task_attempt(trips(spark, 0, 20, "sent")), "trips")
        == 20
    )
    assert collect_values(database.read("trips"), "id") == list(range(20))


def test_publish_sends_messages_exactly_once_despite_task_retries(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    assert (
        topic.publish(
            fail_first_task_attempt(
                spark.range(0, 20, 1, 2).selectExpr("string(id) AS payload")
            )
        )
        == 20
    )
    assert topic.read().agg(
        count_distinct("payload"), count_distinct("msg_offset")
    ).first() == (20, 20)


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k")
    skewed_df = spark.range(0, 900_000, 1, 12).selectExpr(
        "id", "int(if(id % 3 = 0, 0, 1 + id % 20)) AS zone"
    )
    stored_df = warehouse.table("trips", "zone").replace(skewed_df).scan()
    rows_per_file_df = stored_df.filter("zone = 0").groupBy(input_file_name()).count()
    row_counts = collect_values(rows_per_file_df, "count")
    assert sum(row_counts) == 300_000
    assert max(row_counts) <= 100_000


def test_anti_join_splits_skewed_key_when_keys_cannot_be_broadcast(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    setting("spark.sql.shuffle.partitions", "16")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    target_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "md5(string(id)) AS note"
    )
    unmatched_df = anti_join(
        target_df, materialize(target_df.filter("key % 3 = 1"), "offered"), ["key"]
    )
    assert len(unmatched_df.toArrow()) == 60_000
    assert "skew=true" in get_physical_plan(unmatched_df, "simple")
