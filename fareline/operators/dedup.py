"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, lit, row_number

from fareline.functions.names import column


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate by key (null-safe), keeping the first row by ``order_by`` and then by the other columns ascending.

    Every non-key column is a tie-breaker, so the result does not depend on partitioning or task retries.
    Spark applies the rank limit both before and after the shuffle, so a hot key shuffles only one row
    per task. List the highest-cardinality key first, since sorting starts with it.
    """
    tie_breakers = [
        column(name).asc_nulls_last() for name in df.columns if name not in keys
    ]
    sort_order = [*order_by, *tie_breakers] or [lit(0)]
    rank = row_number().over(
        Window.partitionBy(*map(column, keys)).orderBy(*sort_order)
    )
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def keep_latest(df: DataFrame, keys: Sequence[str], version_column: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest value in ``version_column``."""
    return keep_first(df, keys, [column(version_column).desc_nulls_last()])


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once (null-safe), with their row counts in ``n_rows``."""
    return (
        df.groupBy(*map(column, keys))
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
