"""Read JSON Lines and multiline JSON files."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    min_by,
    monotonically_increasing_id,
    try_parse_json,
)

from fareline.functions.text import is_blank
from fareline.operators.json_records import STRICT_JSON
from fareline.operators.unions import union_diagonal
from fareline.storage import escape_glob


def scan_json(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read one row per JSON object, whether top-level or in an array. The schema is inferred unless provided.

    A file contains one JSON value per line or, if ``multi_line``, a single value that cannot be split across tasks.
    If ``multi_line`` is None, the format is detected from each file's first line, so a directory may mix both.
    """

    def read_json(paths: str | list[str], is_multiline: bool) -> DataFrame:
        return spark.read.options(**STRICT_JSON).json(
            paths, schema=schema, multiLine=is_multiline
        )

    file_groups = (
        {} if multi_line is not None else _group_files_by_multiline(spark, path)
    )
    if not file_groups:
        return read_json(path, bool(multi_line))
    return union_diagonal(
        read_json(paths, is_multiline)
        for is_multiline, paths in sorted(file_groups.items())
    )


def _group_files_by_multiline(spark: SparkSession, path: str) -> dict[bool, list[str]]:
    """Group non-empty files by whether their first non-blank line starts a multiline JSON value."""
    first_block_df = spark.read.text(path).filter(
        (col("_metadata.file_block_start") == 0) & ~is_blank(col("value"))
    )
    lines_df = first_block_df.select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("seen")
    )
    first_line = min_by("value", "seen")
    # An object truncated after some of its fields is a malformed record, not the start of pretty-printed JSON.
    starts_multiline = (
        first_line.rlike(r"^\s*(\[|\{\s*$)") & try_parse_json(first_line).isNull()
    )
    file_groups = {}
    for file, is_multiline in (
        lines_df.groupBy("file_path").agg(starts_multiline).collect()
    ):
        file_groups.setdefault(is_multiline, []).append(escape_glob(unquote(file)))
    return file_groups
