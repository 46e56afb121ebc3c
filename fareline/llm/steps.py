"""Helpers for the steps of a long-running job: sharding work, and checkpointing results to survive executor loss."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, pmod, struct, xxhash64

from fareline import storage

SHARD_ROWS = 1_000_000
_LINEAGE_MARKER = "_made_from"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """Write a step's result to shared storage, or to a working ``folder`` in it, and read it back.

    The step's shuffle files are no longer needed after the write, so Spark is configured to delete them immediately
    rather than at a later garbage collection. Peak disk usage is thus the largest shuffle, not the sum of all shuffles.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return storage.materialize(df, label, folder)


def run_resumable_step(
    spark: SparkSession,
    step: Callable[[DataFrame], DataFrame],
    source: str,
    folder: str,
    label: str,
) -> str:
    """Apply ``step`` to the Parquet files at ``source``, or reuse a completed run, and return the output path.

    Each attempt writes to a new directory under ``folder``, then writes a marker file containing the source path, so
    incomplete attempts are never read and nothing is overwritten. The data at ``source`` must be immutable.
    """
    source = storage.qualify_path(spark, source)
    for marker_path in storage.glob_paths(
        spark, f"{storage.escape_glob(f'{folder}/{label}')}-*/{_LINEAGE_MARKER}"
    ):
        if storage.read_text(spark, marker_path) == source:
            return marker_path.removesuffix(f"/{_LINEAGE_MARKER}")
    output_path = storage.qualify_path(spark, f"{folder}/{label}-{uuid.uuid4().hex}")
    with _shuffle_cleanup_enabled(spark):
        step(spark.read.parquet(source)).write.parquet(output_path)
    storage.write_text(spark, f"{output_path}/{_LINEAGE_MARKER}", source)
    return output_path


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back to its input rows on a potentially skewed join key.

    AQE splits a skewed partition only when both shuffles serve just the join, and Spark would otherwise run this
    join in the aggregate's stage. Passing the columns through a generator hides their existing partitioning.
    """
    return aggregated_df.select(inline(array(struct("*"))))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def shard_count(df: DataFrame, n_entries: int) -> int:
    """Return a shard count for ``n_entries`` such that shards fit in memory and divide evenly across partitions."""
    n_partitions = shuffle_partitions(df)
    return n_partitions * max(1, math.ceil(n_entries / SHARD_ROWS / n_partitions))


def apply_per_shard(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by the integer ``shard`` column and apply ``func``, assigning shards to partitions round-robin."""
    partitioned_df = df.repartitionById(shuffle_partitions(df), "shard")
    return partitioned_df.groupBy("shard").applyInArrow(
        lambda table: func(table), schema
    )


def apply_per_document_batch(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of about ``SHARD_ROWS`` rows, keeping all rows of a ``doc_id`` in the same batch."""
    shard = pmod(xxhash64("doc_id"), lit(shard_count(df, df.count()))).cast("int")
    return apply_per_shard(df.withColumn("shard", shard), func, schema)
