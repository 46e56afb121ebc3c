"""Helpers for DataFrame size estimation, partitioning, caching and evaluation."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MIB = 1 << 20
_ROW_GROUP_BYTES = 128 * MIB
_MIN_TASK_BYTES = MIB // 8
_TINY_INPUT_BYTES = 4 * MIB
_TINY_INPUT_TASKS = 16


def estimated_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate: the total file size for a scan, or a very large value if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    After a plain ``withColumn`` the optimizer inlines the expression into every filter that references the
    column. It does not push those filters through a generator, so the value is wrapped in one.
    """
    return rows.select("*", explode(array(value)).alias(name))


def input_bytes(rows: DataFrame) -> int:
    """Return the total estimated size of the plan's leaf relations, or a very large value if unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def repartition_for_parallelism(
    rows: DataFrame, *keys: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys`` if the input has too few row groups to use the available cores.

    Use before work that costs far more per row than a shuffle, such as parsing text. Tiny and large inputs
    are returned unchanged. A stream has no size estimate, so pass a table as ``sized_like`` to use its size.
    """
    reference_df = rows if sized_like is None else sized_like
    size_bytes = input_bytes(reference_df)
    n_tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    n_splits = max(len(reference_df.inputFiles()), size_bytes // _ROW_GROUP_BYTES, 1)
    return rows.repartition(n_tasks, *keys) if n_splits < n_tasks else rows


def rebalance_for_write(rows: DataFrame, partition: Column) -> DataFrame:
    """Cluster rows by partition before a partitioned write, to reduce the number of output files.

    Adaptive execution splits a skewed partition across tasks. It would also coalesce a tiny input into a
    single task that writes every file, so tiny inputs are repartitioned explicitly instead.
    """
    if input_bytes(rows) <= _TINY_INPUT_BYTES:
        return rows.repartition(
            min(rows.sparkSession.sparkContext.defaultParallelism, _TINY_INPUT_TASKS),
            partition,
        )
    return rows.hint("rebalance", partition)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so partitions are recomputed on executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of literal rows whose exact size is known to the planner."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that it does not have to be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
