"""Tests for lookup joins, semi and anti joins, and unions."""

from datetime import date

from fareline.operators.frames import create_literal_df
from fareline.operators.joins import join_lookup, semi_join, anti_join
from fareline.operators.unions import union_diagonal
from tests.support import get_physical_plan, collect_rows


def test_lookup_is_broadcast_only_when_known_to_be_small(spark):
    trips_df = spark.range(10**10)
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(trips_df, spark.range(265), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup(trips_df, spark.range(10**9), "id")
    )


def test_semi_and_anti_joins_are_null_safe_and_do_not_fan_out(spark):
    left_df = create_literal_df(
        spark, [(1, None), (1, None), (1, 2), (None, None)], "a INT, b INT"
    )
    right_df = create_literal_df(
        spark, [(1, None), (1, None), (None, 2)], "a INT, b INT"
    )
    assert collect_rows(semi_join(left_df, right_df, ["a", "b"])) == [
        (1, None),
        (1, None),
    ]
    assert collect_rows(anti_join(left_df, right_df, ["a", "b"])) == [
        (1, 2),
        (None, None),
    ]


def test_diagonal_union_aligns_columns_by_name_and_widens_types(spark):
    first_df = create_literal_df(
        spark, [(1, 7, date(2020, 1, 1))], "id INT, code BIGINT, day DATE"
    )
    second_df = create_literal_df(
        spark, [("R1", 2.5, "new")], "CODE STRING, Id DOUBLE, note STRING"
    )
    union_df = union_diagonal([first_df, second_df])
    assert union_df.dtypes == [
        ("id", "double"),
        ("code", "string"),
        ("day", "date"),
        ("note", "string"),
    ]
    assert collect_rows(union_df) == [
        (1.0, "7", date(2020, 1, 1), None),
        (2.5, "R1", None, "new"),
    ]
