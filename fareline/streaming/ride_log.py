"""A yellow ride table that tracks message offsets, so that gaps left by an outage can be backfilled."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from fareline.operators.frames import cached
from fareline.operators.joins import join_lookup
from fareline.operators.unions import union_all
from fareline.storage import materialize, working_folder
from fareline.streaming.consumers import Consumer
from fareline.streaming.messages import YELLOW_RIDE
from fareline.streaming.relays import event_columns
from fareline.streaming.sinks import BY_PICKUP_DATE, AppendSink
from fareline.streaming.topics import FolderTopic
from fareline.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RideLog:
    """Stores each yellow message exactly once, with its offset and ``loaded_by``, in a ride or dead-letter table."""

    warehouse: Warehouse

    @property
    def rides(self) -> AppendSink:
        """The sink for messages that are JSON objects."""
        return AppendSink(self.warehouse, "ride_log", BY_PICKUP_DATE)

    @property
    def undecodable(self) -> AppendSink:
        """The dead-letter sink for the raw payloads of undecodable messages."""
        return AppendSink(self.warehouse, "ride_log_undecodable")

    def start(self, consumer: Consumer) -> StreamingQuery:
        """Start appending a topic's messages."""
        return consumer.store(YELLOW_RIDE.decode(consumer.messages()), self)

    def backfill(
        self, topic: FolderTopic, stopped_checkpoint: str, resumed_checkpoint: str
    ) -> int:
        """Backfill the messages missed between a stopped consumer and its replacement, and return the number added.

        The consumers are identified by their checkpoint directories, which are not modified. A message is missing if
        its offset lies between their start offsets and is in neither table, so the backfill is idempotent and safe to
        interrupt. Pause the stream while it runs, because a table supports only one writer at a time.
        """
        start_offset, end_offset = (
            topic.saved_start(path) for path in (stopped_checkpoint, resumed_checkpoint)
        )
        if start_offset is None or end_offset is None:
            raise ValueError("both consumers must have been started on this topic")
        offset = col("msg_offset")
        in_range = (offset >= start_offset) & (offset < end_offset)
        stored_df = union_all(
            sink.table.recover().read().select(offset)
            for sink in (self.rides, self.undecodable)
        )
        missing_df = (
            topic.read()
            .select(offset)
            .filter(in_range)
            .join(stored_df.filter(in_range), "msg_offset", "anti")
        )

        with working_folder(self.warehouse.spark, "gap") as temp_dir:
            missing_df = materialize(missing_df, "offsets", temp_dir)
            missing_count, lower, upper = missing_df.agg(
                count("*"), F.min(offset), F.max(offset)
            ).first()
            if missing_count:
                gap_df = join_lookup(
                    topic.read().filter(offset.between(lower, upper)),
                    missing_df,
                    "msg_offset",
                    "semi",
                )
                for sink, sink_df in self._sorted_out(
                    YELLOW_RIDE.decode(gap_df), "backfill"
                ):
                    sink.table.append_whole(sink_df)
        log.info("backfilled %d messages", missing_count)
        return missing_count

    def prepare(self, template_df: DataFrame) -> None:
        for sink, sink_df in self._sorted_out(template_df, "stream"):
            sink.prepare(sink_df)

    def write(self, batch_df: DataFrame, delivery_id: str) -> None:
        with cached(batch_df):
            for sink, sink_df in self._sorted_out(batch_df, "stream"):
                sink.write(sink_df, delivery_id)

    def read(self) -> DataFrame:
        return self.rides.read()

    def _sorted_out(
        self, decoded_df: DataFrame, loaded_by: str
    ) -> list[tuple[AppendSink, DataFrame]]:
        lineage_cols = ("msg_offset", lit(loaded_by).alias("loaded_by"))
        return [
            (
                self.rides,
                decoded_df.filter("is_object").select(*lineage_cols, *event_columns()),
            ),
            (
                self.undecodable,
                decoded_df.filter("NOT is_object").select(*lineage_cols, "payload"),
            ),
        ]
