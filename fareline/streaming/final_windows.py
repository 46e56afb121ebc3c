"""Append-only window aggregation: each window is published once, and rides arriving after it closes are dropped."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from fareline import storage
from fareline.operators.frames import cached
from fareline.operators.lateness import (
    WatermarkedWindows,
    closing_offsets,
    drop_late_events,
)
from fareline.streaming.consumers import Consumer
from fareline.streaming.messages import YELLOW_RIDE
from fareline.streaming.sinks import (
    Sink,
    build_delivery_properties,
    is_delivery_committed,
)
from fareline.warehouse import Table

TEN_SECOND_WINDOWS = WatermarkedWindows(
    size=timedelta(seconds=10), delay=timedelta(seconds=5)
)

_LAST_CLOSED_WINDOW_KEY = "last_closed_window"
_NO_CLOSED_WINDOW = -(1 << 62)


@dataclass(frozen=True)
class FinalWindows:
    """Aggregates yellow taxi trips and revenue per window and pickup zone, independent of micro-batch boundaries.

    Closed windows are appended to ``published``. The few that are still open are stored in the unpartitioned
    state table ``open_windows``, which also tracks the job's progress.
    """

    published: Sink
    open_windows: Table
    windows: WatermarkedWindows = TEN_SECOND_WINDOWS

    def start(self, consumer: Consumer) -> StreamingQuery:
        """Start consuming a topic."""
        consumer = consumer.in_order()
        rides_df = self.windows.assign(
            YELLOW_RIDE.events(consumer.messages()), "event_time"
        )
        rides_df = rides_df.select(
            "msg_offset", "window_no", "closes_no", "pulocationid", "total_amount"
        )
        self.open_windows.ensure(_as_totals(rides_df))
        self.published.prepare(self._for_publishing(_as_totals(rides_df)))
        return consumer.run(rides_df, self._add_batch)

    def close_remaining(self) -> None:
        """Flush the remaining open windows. Call this only after the input has ended and the job has stopped."""
        state_df = self.open_windows.recover().read()
        latest_window = state_df.agg(F.max("window_no")).first()[0]
        if latest_window is not None:
            self._close(state_df, latest_window, {})

    def _add_batch(self, rides_df: DataFrame, delivery_id: str) -> None:
        if is_delivery_committed(self.open_windows, delivery_id):
            return
        last_closed = self._last_closed()
        with (
            cached(rides_df.filter(col("window_no") > last_closed)) as pending_df,
            storage.working_folder(self.open_windows.spark, "batch") as folder,
        ):
            offsets_df = storage.materialize(
                closing_offsets(pending_df), "closings", folder
            )
            new_last_closed = offsets_df.agg(
                greatest(F.max("window_no"), lit(last_closed))
            ).first()[0]
            subtotals_df = _as_totals(
                drop_late_events(pending_df, offsets_df)
            ).unionByName(self.open_windows.read())
            totals_df = subtotals_df.groupBy("window_no", "pulocationid").agg(
                F.sum("num_trips").alias("num_trips"),
                F.sum("total_revenue").alias("total_revenue"),
            )
            self._close(
                storage.materialize(totals_df, "totals", folder),
                new_last_closed,
                build_delivery_properties(delivery_id),
            )

    def _close(
        self, totals_df: DataFrame, last_window: int, properties: dict[str, str]
    ) -> None:
        """Publish closed windows, then save state. The delivery ID is the window range, so retries are idempotent."""
        is_closed = col("window_no") <= last_window
        delivery_id = f"after_{self._last_closed()}_to_{last_window}"
        self.published.write(
            self._for_publishing(totals_df.filter(is_closed)), delivery_id
        )
        self.open_windows.rewrite(
            totals_df.filter(~is_closed),
            notes={**properties, _LAST_CLOSED_WINDOW_KEY: str(last_window)},
        )

    def _last_closed(self) -> int:
        return int(
            self.open_windows.notes().get(_LAST_CLOSED_WINDOW_KEY, _NO_CLOSED_WINDOW)
        )

    def _for_publishing(self, totals_df: DataFrame) -> DataFrame:
        window_start = self.windows.start(col("window_no")).alias("window_start")
        return totals_df.select(
            window_start, "pulocationid", "num_trips", "total_revenue"
        )


def _as_totals(rides_df: DataFrame) -> DataFrame:
    return rides_df.selectExpr(
        "window_no", "pulocationid", "1L AS num_trips", "total_amount AS total_revenue"
    )
