"""Topic consumers, each with its own checkpoint."""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fareline.streaming.sinks import Sink
from fareline.streaming.topics import StartPosition, Topic

log = logging.getLogger(__name__)

# Receives a micro-batch and its delivery ID. After a restart, the last batch may be replayed with the same ID.
BatchHandler = Callable[[DataFrame, str], object]

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Consumer:
    """Reads ``topic`` and checkpoints its offsets and window state in the shared directory ``progress``.

    It stops once all available messages are processed, unless ``every`` sets a trigger interval such as
    "10 seconds". When restarted with the same directory, it resumes from the checkpoint.

    Aggregations use at most ``state_partitions`` state store partitions. Each one writes a file per batch,
    and per-zone windows need far fewer partitions than the session's full-table shuffles.
    """

    topic: Topic
    progress: str
    start: StartPosition = field(default_factory=StartPosition)
    every: str | None = None
    state_partitions: int = 8
    sorter: Consumer | None = field(default=None, repr=False)

    def messages(self) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""
        return self.topic.stream(self.start, self.progress)

    def in_order(self) -> Consumer:
        """Return a copy of this consumer in which each batch has higher offsets than all previous batches.

        A file-based topic may store offsets out of order. In that case a ``sorter`` copies all new messages into
        the ``progress`` directory with one stateless shuffle, and the job reads them in batches of the usual size.
        """
        if ordered_topic := self.topic.in_order():
            return replace(self, topic=ordered_topic)
        sorter = replace(
            self,
            topic=replace(self.topic, batch_bytes_per_core=None),
            progress=f"{self.progress}/sorter",
        )
        staging_topic = replace(
            self.topic, path=f"{self.progress}/sorted", files_in_order=True
        )
        return replace(self, topic=staging_topic, start=StartPosition(), sorter=sorter)

    def store(
        self, stream_df: DataFrame, sink: Sink, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start writing a stream derived from :meth:`messages` to a sink."""
        sink.prepare(stream_df)
        return self.run(stream_df, sink.write, output_mode)

    def run(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` for each micro-batch of a stream derived from :meth:`messages`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs reset with a new checkpoint directory. The query ID is unique and survives restarts.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}-{batch_id}")

        sort_query = self.sorter and self.sorter.run(
            self.sorter.messages(), self.topic.append_sorted
        )
        if sort_query and not self.every:
            sort_query.awaitTermination()
        if output_mode != "append":
            stream_df = _cap_shuffle_partitions(stream_df, self.state_partitions)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        query = writer.option(
            "checkpointLocation", f"{self.progress}/checkpoint"
        ).start()
        if sort_query and self.every:
            threading.Thread(
                target=_link_query_termination, args=(sort_query, query), daemon=True
            ).start()
        return query


def _link_query_termination(sorting: StreamingQuery, job: StreamingQuery) -> None:
    while sorting.isActive and job.isActive:
        time.sleep(0.2)
    if error := sorting.exception():
        log.error("stopping the job, as its messages could not be sorted: %s", error)
    sorting.stop()
    job.stop()


def _cap_shuffle_partitions(stream_df: DataFrame, max_partitions: int) -> DataFrame:
    """Cap the stream's shuffle partitions, using an isolated session so that other jobs are unaffected."""
    shared_session = stream_df.sparkSession
    if int(shared_session.conf.get(_SHUFFLE_PARTITIONS)) <= max_partitions:
        return stream_df
    isolated_session = shared_session.newSession()
    for key, value in (
        shared_session.conf.getAll | {_SHUFFLE_PARTITIONS: max_partitions}
    ).items():
        if isolated_session.conf.get(key, None) != value:
            isolated_session.conf.set(key, value)
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{shared_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        shared_session.catalog.dropGlobalTempView(view_name)
