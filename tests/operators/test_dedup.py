"""Tests for deduplication by key."""

import random

import pytest
from pyspark.sql.functions import col

from fareline.operators.dedup import keep_first, keep_latest, find_duplicate_keys
from fareline.operators.frames import create_literal_df
from tests.support import in_order, get_physical_plan, collect_rows

COLUMNS = "key INT, version INT, note STRING"


@pytest.mark.parametrize("partitions", [1, 5])
def test_keeps_latest_version_and_breaks_ties_by_smallest_row(spark, partitions):
    rng = random.Random(partitions)
    rows = [
        tuple(map(rng.choice, ([None, *range(30)], [None, 1, 2], [None, "a", "B"])))
        for _ in range(200)
    ]
    latest_by_key = {}
    for row in sorted(in_order(rows), key=lambda row: -(row[1] or 0)):
        latest_by_key.setdefault(row[0], row)

    deduplicated_df = keep_latest(
        create_literal_df(spark, rows, COLUMNS).repartition(partitions),
        ["key"],
        "version",
    )
    assert collect_rows(deduplicated_df) == in_order(latest_by_key.values())


def test_deduplicates_when_all_columns_are_keys(spark):
    assert collect_rows(
        keep_first(create_literal_df(spark, [(1,), (1,), (None,)], "key INT"), ["key"])
    ) == [(1,), (None,)]


def test_hot_key_is_reduced_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).withColumn("key", col("id") % 2)
    pre_shuffle_plan = get_physical_plan(keep_first(df, ["key"]), "simple").partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_find_duplicate_keys_treats_nulls_as_equal(spark):
    df = create_literal_df(
        spark, [(None, 1, "a"), (None, 1, "b"), (1, 1, "a"), (1, 2, "a")], COLUMNS
    )
    assert collect_rows(find_duplicate_keys(df, ["key", "version"])) == [(None, 1, 2)]
