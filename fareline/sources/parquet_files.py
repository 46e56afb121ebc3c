"""Read Parquet files with schema drift and compute file size statistics."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count
from pyspark.sql.types import StructType

from fareline.concurrency import run_concurrently
from fareline.operators.frames import MIB
from fareline.operators.unions import union_diagonal
from fareline.storage import base_name, escape_glob, glob_paths

JOB_FAILURES = (Py4JJavaError, PySparkException)

_CORRUPT_FILE_PATTERN = re.compile(r"\[(?:FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER).*")
_SCHEMA_CONFLICT_PATTERN = re.compile(r"\[(?:CANNOT_MERGE_|COLUMN_ALREADY_EXISTS)")


def scan_schema_groups(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Read ``paths`` (files or flat directories) as one DataFrame per merged schema, preserving all columns.

    The executors read all footers and merge their schemas. Merging fails when a column has conflicting types, so
    the paths are then split in half recursively until each group merges.
    """
    paths_by_schema = defaultdict(list)
    for schema, group in (
        _group_by_compatible_schema(spark, [escape_glob(path) for path in paths])
        if paths
        else ()
    ):
        paths_by_schema[schema] += group
    return [
        spark.read.schema(schema).parquet(*group)
        for schema, group in paths_by_schema.items()
    ]


def extract_file_read_error(error: Exception) -> str | None:
    """Return Spark's error message if the job failed on an unreadable file, otherwise None."""
    match = _CORRUPT_FILE_PATTERN.search(str(error))
    return match and match[0]


def find_file_read_error(spark: SparkSession, paths: Sequence[str]) -> str | None:
    """Fully scan the files and return the first read error, or None if all are readable."""
    try:
        for df in scan_schema_groups(spark, paths):
            df.write.format("noop").mode("append").save()
    except JOB_FAILURES as error:
        if not extract_file_read_error(error):
            raise
        return extract_file_read_error(error)
    return None


def scan_parquet_by_name(spark: SparkSession, pattern: str) -> DataFrame:
    """Read all paths matching a glob pattern as one DataFrame, aligning columns by name and widening their types."""
    paths = [
        path
        for path in glob_paths(spark, pattern)
        if not base_name(path).startswith(("_", "."))
    ]
    if not paths:
        raise FileNotFoundError(f"nothing matches {pattern}")
    return union_diagonal(scan_schema_groups(spark, paths))


def file_size_stats(df: DataFrame, *group_by: str) -> DataFrame:
    """Return the row count, file count, min and max rows per file, and mean file size per group of a file scan."""
    per_file_df = df.groupBy(
        *group_by, "_metadata.file_path", "_metadata.file_size"
    ).agg(count("*").alias("rows"))
    return per_file_df.groupBy(*group_by).agg(
        F.sum("rows").alias("row_count"),
        count("*").cast("int").alias("file_count"),
        F.min("rows").alias("min_file_rows"),
        F.max("rows").alias("max_file_rows"),
        (avg("file_size") / MIB).alias("avg_file_mib"),
    )


def _group_by_compatible_schema(
    spark: SparkSession, patterns: list[str]
) -> list[tuple[StructType, list[str]]]:
    try:
        return [
            (spark.read.option("mergeSchema", True).parquet(*patterns).schema, patterns)
        ]
    except JOB_FAILURES as error:
        if len(patterns) == 1:
            patterns = [
                escape_glob(file) for file in glob_paths(spark, f"{patterns[0]}/[^_.]*")
            ]
        if len(patterns) < 2 or not _SCHEMA_CONFLICT_PATTERN.search(str(error)):
            raise
    halves = patterns[: len(patterns) // 2], patterns[len(patterns) // 2 :]
    left, right = run_concurrently(
        spark, *(partial(_group_by_compatible_schema, spark, half) for half in halves)
    )
    return left + right
