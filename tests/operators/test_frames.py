"""Tests for repartitioning for parallelism and computing multiple aggregates in one scan."""

import pytest
from pyspark.sql.functions import col, count_if, lit

from fareline.operators.frames import repartition_for_parallelism
from fareline.operators.tallies import aggregate_to_rows
from tests.support import get_physical_plan, collect_rows


@pytest.mark.parametrize(
    ("rows", "shuffled"),
    [(10**3, False), (10**6, True), (10**10, False)],
    ids=["tiny", "one row group", "large"],
)
def test_repartitions_only_when_cores_would_be_idle(spark, rows, shuffled):
    assert (
        "Exchange"
        in get_physical_plan(
            repartition_for_parallelism(spark.range(0, rows, 1, 1), "id")
        )
    ) == shuffled


@pytest.mark.parametrize(("rows", "counts"), [(10, [5, 4]), (0, [0, 0])])
def test_aggregate_to_rows_emits_every_row_even_for_empty_input(spark, rows, counts):
    row_specs = [
        {"factor": lit(n), "multiples": count_if(col("id") % n == 0)} for n in (2, 3)
    ]
    assert collect_rows(aggregate_to_rows(spark.range(rows), row_specs)) == list(
        zip((2, 3), counts, strict=True)
    )
