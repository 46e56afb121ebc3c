"""Tests for running user-supplied Python steps and SQL."""

import pytest
from pyspark.errors import PythonException

from fareline.operators.frames import create_literal_df
from fareline.operators.python_steps import pandas_step, python_transform
from fareline.operators.sql_views import sql_over_views
from tests.support import parse_time, collect_rows

COLUMNS = "id BIGINT, time TIMESTAMP_NTZ, flag STRING"
ROWS = [(2**62 + 1, parse_time("2024-03-10 02:30"), " y"), (None, None, None)]


@pytest.mark.parametrize(
    "step",
    [
        lambda batch: batch.select(["flag", "time", "id"]),
        pandas_step(lambda pdf: pdf.copy()),
    ],
    ids=["arrow", "pandas"],
)
def test_python_step_preserves_values(spark, step):
    assert (
        collect_rows(
            python_transform(create_literal_df(spark, ROWS, COLUMNS), step, COLUMNS)
        )
        == ROWS
    )


@pytest.mark.parametrize(
    "declared",
    ["id BIGINT", COLUMNS + ", more INT", COLUMNS.replace("BIGINT", "DOUBLE")],
)
def test_output_schema_mismatch_raises(spark, declared):
    with pytest.raises(PythonException, match="but declared"):
        python_transform(
            create_literal_df(spark, ROWS, COLUMNS), lambda batch: batch, declared
        ).collect()


def test_sql_parameters_are_bound_not_interpolated(spark):
    views = {"flags": create_literal_df(spark, ROWS, COLUMNS)}
    sql = "SELECT count(*) FROM flags WHERE flag = :flag"
    assert sql_over_views(spark, sql, views, {"flag": " y"}).first()[0] == 1
    assert sql_over_views(spark, sql, views, {"flag": "' OR ''='"}).first()[0] == 0
