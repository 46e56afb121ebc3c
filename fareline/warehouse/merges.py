"""Incremental load strategies. Each rewrites only the affected partitions and can be retried if interrupted.

Key comparisons are null-safe: null matches null.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit

from fareline.functions.names import column
from fareline.functions.times import DateTimeLike, as_datetime, in_interval
from fareline.operators.dedup import keep_first
from fareline.operators.joins import join_lookup, semi_join, anti_join
from fareline.storage import materialize
from fareline.warehouse.partitions import PartitionValue
from fareline.warehouse.table import Table


def append_widening(table: Table, rows: DataFrame, clustered: bool = False) -> Table:
    """Append all rows after adding any new columns to the table schema. Not idempotent: a rerun appends again."""
    table.add_new_columns(rows)
    return table.append_whole(rows, clustered)


def insert_new(
    table: Table,
    rows: DataFrame,
    key: str,
    source: str | None = None,
    partitions: Collection[PartitionValue] | None = None,
) -> DataFrame:
    """Append and return the rows whose ``key`` is not in the table. Rows sharing a new key are all inserted.

    If ``source`` names a string column holding each row's source file, the result is the same as merging the files
    one by one in name order. ``partitions`` limits the scan for existing keys to the partitions that can hold them.
    """
    # The lowest priority value wins. Existing keys get the empty string, which sorts before every source.
    priority = concat(lit("+"), column(source)) if source else lit("+")
    keys_df = rows.select(column(key), priority.alias("_claim"))
    if table.exists():
        keys_df = keys_df.unionByName(
            table.recover()
            .read(partitions)
            .select(column(key), lit("").alias("_claim"))
        )

    # Only keys are shuffled. Conflicting keys are usually few, so the full rows go through a broadcast join.
    grouped_by_key = keys_df.groupBy(column(key).alias("_key"))
    priority_ranges_df = grouped_by_key.agg(
        F.min("_claim").alias("_first"), F.max("_claim").alias("_last")
    )
    conflicts_df = materialize(
        priority_ranges_df.filter("_first != _last").drop("_last"), "contested"
    )
    joined_df = join_lookup(rows, conflicts_df, column(key).eqNullSafe(col("_key")))
    new_df = joined_df.filter(coalesce("_first", priority) == priority).drop(
        *conflicts_df.columns
    )
    table.append_whole(new_df)
    return new_df


def delete_insert(table: Table, rows: DataFrame, keys: Sequence[str]) -> Table:
    """Delete every existing row whose key occurs in ``rows``, then insert all of ``rows``."""
    return _upsert_by_keys(table, rows, rows, keys)


def upsert(table: Table, rows: DataFrame, keys: Sequence[str]) -> Table:
    """Update or insert one row per key. The input is deduplicated by keeping the row that sorts first."""
    return _upsert_by_keys(table, keep_first(rows, keys), rows, keys)


def replace_interval(
    table: Table,
    rows: DataFrame,
    time_column: str,
    start: DateTimeLike,
    end: DateTimeLike,
) -> Table:
    """Overwrite the interval ``start <= time_column < end`` with the matching ``rows``, clearing it if none match."""
    start, end = as_datetime(start), as_datetime(end)
    if start >= end:
        raise ValueError(f"the interval from {start} to {end} is empty")
    in_range = in_interval(column(time_column), start, end)
    out_of_range = ~coalesce(in_range, lit(False))
    rows = rows.filter(in_range)
    table.ensure(rows)

    if not table.partition_by:
        return table.rewrite(_union_by_name(table.read().filter(out_of_range), rows))
    if table.dates and table.dates.time_column == time_column:
        first, last = (
            str(table.dates.containing(timestamp))
            for timestamp in (start, end - timedelta.resolution)
        )
        affected_partitions = {
            name for name in table.partitions() if name and first <= name <= last
        }
    else:
        affected_partitions = (
            table.partitions_of(_union_by_name(table.read().filter(in_range), rows))
            & table.partitions()
        )
    if not affected_partitions:
        return table.overwrite(rows)
    return table.rewrite(
        _union_by_name(table.read(affected_partitions).filter(out_of_range), rows),
        affected_partitions,
    )


def load_incremental(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    full_refresh: bool = False,
    clustered: bool = False,
) -> Table:
    """Merge only the rows strictly newer than the table's high watermark, adding any new columns to the schema.

    Late-arriving rows are skipped until a ``full_refresh``, which rebuilds the table from all of ``rows``.
    For ``clustered`` see :meth:`Table.append`.
    """
    if (
        full_refresh
        or not table.exists()
        or table.is_half_built()
        or not table.recover().has_files()
    ):
        return table.replace(rows, clustered)
    table.add_new_columns(rows)
    high_watermark = _get_high_watermark(table, time_column)
    if high_watermark is None:
        return delete_insert(table, rows, keys)

    incremental_df = rows.filter(
        column(time_column)
        > lit(high_watermark).cast(rows.schema[time_column].dataType)
    )
    if time_column in keys:
        # Keys past the high watermark cannot match an existing row, so an append is enough.
        return table.append_whole(incremental_df, clustered)
    return delete_insert(table, incremental_df, keys)


def _get_high_watermark(table: Table, time_column: str) -> str | None:
    """Return the maximum ``time_column`` as a string. If partitioned by it, usually only the last partition is read."""

    def get_max_time(partitions: Collection[PartitionValue] | None) -> str | None:
        return (
            table.read(partitions)
            .agg(F.max(column(time_column)).cast("string"))
            .first()[0]
        )

    if not (table.dates and table.dates.time_column == time_column):
        return get_max_time(None)
    # Years beyond 9999 have a leading plus sign, so they would come first in a string sort.
    sorted_partitions = sorted(
        filter(None, table.partitions()), key=lambda day: (int(day[:-6]), day[-5:])
    )
    return get_max_time(sorted_partitions[-1:]) or get_max_time(None)


def _upsert_by_keys(
    table: Table, rows: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> Table:
    """Upsert ``rows``, taking keys and partitions from ``source_df``, which has the same keys but may be cheaper."""
    if not table.ensure(rows).has_files():
        return table.overwrite(rows)
    partitions = (
        _get_affected_partitions(table, source_df, keys) if table.partition_by else None
    )
    return table.rewrite(
        _union_by_name(anti_join(table.read(partitions), source_df, keys), rows),
        partitions or (),
    )


def _get_affected_partitions(
    table: Table, rows: DataFrame, keys: Sequence[str]
) -> set[PartitionValue]:
    """Return the existing partitions that ``rows`` belong to or that contain any of their keys."""
    target_partitions = table.partitions_of(rows) & table.partitions()
    key_determines_partition = (
        table.dates.time_column if table.dates else table.partition_column
    ) in keys
    if key_determines_partition:
        return target_partitions
    return target_partitions | table.partitions_of(semi_join(table.read(), rows, keys))


def _union_by_name(existing_df: DataFrame, rows: DataFrame) -> DataFrame:
    return existing_df.unionByName(rows, allowMissingColumns=True)
