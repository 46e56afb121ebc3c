"""Message-level jobs that publish trips and store, validate and count rides."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from fareline.operators.frames import cached, create_literal_df
from fareline.sources.datasets import MESSAGE_COLUMNS
from fareline.streaming.consumers import Consumer
from fareline.streaming.messages import GREEN_RIDE, YELLOW_RIDE, MessageFormat
from fareline.streaming.sinks import Sink, SnapshotSink
from fareline.streaming.topics import Topic
from fareline.warehouse import Table

log = logging.getLogger(__name__)


class InvalidMessageError(Exception):
    """Raised when a fail-fast consumer encounters an invalid message."""


def publish_trips(
    trips_df: DataFrame,
    message_format: MessageFormat,
    topic: Topic,
    rejects_table: Table,
) -> int:
    """Publish each trip as a message and return the number sent. Unencodable trips go to ``rejects_table``."""
    rejects_table.append(trips_df.filter(~message_format.can_encode()))
    sent = topic.publish(
        trips_df.filter(message_format.can_encode()).select(
            message_format.encode().alias("payload")
        )
    )
    log.info("sent %d messages", sent)
    return sent


def store_events(consumer: Consumer, sink: Sink) -> StreamingQuery:
    """Append the yellow rides that have a pickup time to ``sink``."""
    return consumer.store(
        YELLOW_RIDE.events(consumer.messages()).select(event_columns()), sink
    )


def pass_through(
    consumer: Consumer, events_sink: Sink, dead_letter_sink: Sink
) -> StreamingQuery:
    """Append yellow messages that are JSON objects to ``events_sink``, and the rest to ``dead_letter_sink``."""
    rides_df = YELLOW_RIDE.decode(consumer.messages()).withColumn(
        "reason", when(~col("is_object"), "malformed")
    )
    return _route_messages(
        consumer, rides_df, events_sink, dead_letter_sink, stop_at_fault=False
    )


def validate_rides(
    consumer: Consumer,
    valid_sink: Sink,
    invalid_sink: Sink,
    stop_at_fault: bool = False,
) -> StreamingQuery:
    """Append yellow messages with exactly the expected keys to ``valid_sink``, and the rest to ``invalid_sink``.

    With ``stop_at_fault``, the job stores messages up to and including the lowest invalid offset, and then fails.
    """
    consumer = consumer.in_order() if stop_at_fault else consumer
    return _route_messages(
        consumer,
        YELLOW_RIDE.validate(consumer.messages()),
        valid_sink,
        invalid_sink,
        stop_at_fault,
    )


def count_long_trips(
    consumer: Consumer, sink: SnapshotSink, above_miles: float = 5
) -> StreamingQuery:
    """Maintain running counts of all green rides and of those longer than ``above_miles``."""

    def compute_totals(messages_df: DataFrame) -> DataFrame:
        return GREEN_RIDE.decode(messages_df).agg(
            count_if("is_object").alias("total_trips"),
            count_if(col("trip_distance") > above_miles).alias("long_trips"),
        )

    return _store_running_totals(consumer, compute_totals, sink)


def count_messages(consumer: Consumer, sink: SnapshotSink) -> StreamingQuery:
    """Maintain a running count of consumed messages, along with their minimum and maximum offsets."""

    def compute_totals(messages_df: DataFrame) -> DataFrame:
        return messages_df.selectExpr(
            "count(*) AS message_count",
            "min(msg_offset) AS first_offset",
            "max(msg_offset) AS last_offset",
        )

    return _store_running_totals(consumer, compute_totals, sink)


def _store_running_totals(
    consumer: Consumer, agg_fn: Callable[[DataFrame], DataFrame], sink: SnapshotSink
) -> StreamingQuery:
    if not sink.table.exists():
        # An empty topic triggers no micro-batch, so initialize the table with the totals for an empty input.
        sink.table.overwrite(
            agg_fn(create_literal_df(sink.table.spark, [], MESSAGE_COLUMNS))
        )
    return consumer.store(agg_fn(consumer.messages()), sink, "complete")


def event_columns() -> list[Column | str]:
    """Return the columns to store for a decoded yellow message."""
    return [
        "pulocationid",
        "dolocationid",
        *YELLOW_RIDE.amounts,
        col("event_time").alias("pickup_datetime"),
    ]


def _route_messages(
    consumer: Consumer,
    rides_df: DataFrame,
    valid_sink: Sink,
    invalid_sink: Sink,
    stop_at_fault: bool,
) -> StreamingQuery:
    """Route rows with a failure ``reason`` to ``invalid_sink``, the rest to ``valid_sink``, decoding each batch once."""
    is_invalid = col("reason").isNotNull()
    error_cols = ("msg_offset", "reason", "payload")
    stream = rides_df.withColumn("payload", when(is_invalid, col("payload"))).select(
        *event_columns(), *error_cols
    )
    valid_sink.prepare(stream.drop(*error_cols))
    invalid_sink.prepare(stream.select(*error_cols))

    def process_batch(batch_df: DataFrame, delivery_id: str) -> None:
        with cached(batch_df):
            stop_offset = (
                batch_df.filter(is_invalid).agg(F.min("msg_offset")).first()[0]
                if stop_at_fault
                else None
            )
            output_df = (
                batch_df
                if stop_offset is None
                else batch_df.filter(col("msg_offset") <= stop_offset)
            )
            valid_sink.write(
                output_df.filter(~is_invalid).drop(*error_cols), delivery_id
            )
            invalid_sink.write(
                output_df.filter(is_invalid).select(*error_cols), delivery_id
            )
        if stop_offset is not None:
            raise InvalidMessageError(
                f"stopped at the unsound message with offset {stop_offset}"
            )

    return consumer.run(stream, process_batch)
