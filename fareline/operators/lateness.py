"""A per-message watermark, computed without a global sort.

Spark's built-in watermark advances between micro-batches, so the events it drops depend on batch boundaries.
Here a window closes at the first message, by offset, whose event time minus the delay reaches the window's end.
That closing offset is derived from one minimum per window, and a message is late if its own offset is higher.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least

from fareline.functions.numbers import floor_divide
from fareline.functions.times import epoch_millis, from_epoch_millis, seconds_between
from fareline.operators.joins import join_lookup

_WINDOWS_PER_BLOCK = 1 << 14
_OFFSETS_PER_BLOCK = 1 << 17
_MILLISECOND = timedelta(milliseconds=1)


@dataclass(frozen=True)
class WatermarkedWindows:
    """Tumbling windows, numbered from the epoch, with a watermark that trails the maximum event time by ``delay``."""

    size: timedelta
    delay: timedelta

    def __post_init__(self) -> None:
        if self.size < _MILLISECOND or self.delay < timedelta(0):
            raise ValueError(
                "windows need a size of at least a millisecond and a delay that is not negative"
            )

    def assign(self, events: DataFrame, time_column: str) -> DataFrame:
        """Add each event's window as ``window_no`` and the latest window it closes as ``closes_no``."""
        millis = epoch_millis(col(time_column))
        size_millis = self.size // _MILLISECOND
        closes_no = floor_divide(millis - self.delay // _MILLISECOND, size_millis) - 1
        return events.withColumns(
            {"window_no": floor_divide(millis, size_millis), "closes_no": closes_no}
        )

    def start(self, window_no: Column) -> Column:
        """Return the start time of a window."""
        return from_epoch_millis(window_no * (self.size // _MILLISECOND))


def closing_offsets(events: DataFrame) -> DataFrame:
    """Return ``window_no`` and ``closing_offset`` for the windows closed by these window-assigned events."""
    min_offsets = events.groupBy("window_no", "closes_no").agg(
        F.min("msg_offset").alias("offset")
    )
    offsets = min_offsets.selectExpr(
        "stack(2, closes_no, offset, window_no, NULL) AS (window_no, offset)"
    )
    offsets = offsets.withColumn(
        "block", floor_divide(col("window_no"), _WINDOWS_PER_BLOCK)
    )
    offsets = (
        offsets.repartition("block")
        .groupBy("block", "window_no")
        .agg(F.min("offset").alias("offset"))
    )

    # A message also closes all earlier windows. Compute that running minimum within blocks of consecutive windows
    # and then across blocks, so that no task has to hold every window.
    later_blocks = Window.orderBy(desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = offsets.groupBy("block").agg(
        F.min(F.min("offset")).over(later_blocks).alias("carried")
    )
    running_min = F.min("offset").over(
        Window.partitionBy("block").orderBy(desc("window_no"))
    )
    window_offsets = offsets.withColumn("offset", running_min).join(carryover, "block")
    return window_offsets.select(
        "window_no", least("offset", "carried").alias("closing_offset")
    ).dropna()


def drop_late_events(events: DataFrame, closed_windows: DataFrame) -> DataFrame:
    """Filter window-assigned events to those that arrived while their window was open."""
    on_time = col("closing_offset").isNull() | (
        col("msg_offset") <= col("closing_offset")
    )
    return (
        join_lookup(events, closed_windows, "window_no")
        .filter(on_time)
        .drop("closing_offset")
    )


def with_lag(events: DataFrame, time_column: str) -> DataFrame:
    """Add ``lag_seconds``: how far each event lags the maximum event time seen up to its ``msg_offset``.

    Offsets are unique, so each offset block has a bounded size. The single-partition window sees only one row per block.
    """
    blocks = events.withColumn(
        "block", floor_divide(col("msg_offset"), _OFFSETS_PER_BLOCK)
    )
    earlier_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carryover = blocks.groupBy("block").agg(
        F.max(F.max(time_column)).over(earlier_blocks).alias("carried")
    )
    running_max = blocks.withColumn(
        "newest",
        F.max(time_column).over(Window.partitionBy("block").orderBy("msg_offset")),
    )
    lag = seconds_between(col(time_column), greatest("newest", "carried"))
    return running_max.join(carryover, "block").select(
        *events.columns, lag.alias("lag_seconds")
    )
