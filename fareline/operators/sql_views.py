"""Run caller-supplied SQL against DataFrames registered as temporary views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(
    spark: SparkSession,
    sql: str,
    views: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register ``views`` as temporary views and run ``sql``. ``:name`` parameters are bound, not interpolated."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, dict(parameters or {}))
