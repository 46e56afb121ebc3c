"""Topics: replayable logs of unkeyed text messages, read as (msg_offset, logged_at, payload)."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    when,
)

from fareline import storage
from fareline.functions.times import (
    DateTimeLike,
    as_datetime,
    at_time_zone,
    utc_now,
    timestamp_ntz_literal,
)
from fareline.operators.frames import (
    MIB,
    create_literal_df,
    repartition_for_parallelism,
)
from fareline.sources.datasets import MESSAGE_COLUMNS

_MIN_OFFSET = -(1 << 63)
_SORTED_FILE_BYTES = 128 * MIB


@dataclass(frozen=True)
class StartPosition:
    """A new consumer's start position: the earliest message, after the latest, or a UTC arrival ``time``."""

    mode: Literal["earliest", "latest", "timestamp"] = "earliest"
    time: DateTimeLike | None = None

    def __post_init__(self) -> None:
        if self.mode not in ("earliest", "latest", "timestamp"):
            raise ValueError(f"unknown start mode {self.mode!r}")
        if (self.mode == "timestamp") != (self.time is not None):
            raise ValueError(
                "a start time goes with the mode 'timestamp', and only with it"
            )


class Topic(Protocol):
    """A message log that supports publishing and streaming reads."""

    def publish(self, payloads_df: DataFrame) -> int:
        """Publish each row's ``payload`` as a message and return the number sent."""

    def stream(self, start: StartPosition, checkpoint_dir: str) -> DataFrame:
        """Stream the messages. ``start`` applies only if ``checkpoint_dir`` has no saved position."""

    def in_order(self) -> Topic | None:
        """Return a view of the topic whose micro-batches arrive in increasing offset order, or None if unsupported."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Supports one publisher at a time.

    A backlog is processed in micro-batches of ``batch_bytes_per_core`` per core, oldest files first.
    Jobs that require offset order read a sorted copy, unless ``files_in_order`` guarantees that older files contain
    lower offsets.
    """

    spark: SparkSession
    path: str
    batch_bytes_per_core: int | None = 512 * MIB
    files_in_order: bool = False

    def read(self) -> DataFrame:
        """Return all messages currently in the topic."""
        if not storage.glob_paths(self.spark, self.path):
            return create_literal_df(self.spark, [], MESSAGE_COLUMNS)
        return self.spark.read.schema(MESSAGE_COLUMNS).parquet(
            self.path, recursiveFileLookup=True
        )

    def append(self, messages_df: DataFrame) -> None:
        """Append messages that already have offsets and arrival times, such as archived messages."""
        messages_df.select("msg_offset", "logged_at", "payload").write.parquet(
            self.path, "append"
        )

    def publish(self, payloads_df: DataFrame) -> int:
        start_offset = max(self._first_offset(StartPosition("latest")), 0)
        offset = monotonically_increasing_id() + start_offset
        self.append(
            payloads_df.withColumns({"msg_offset": offset, "logged_at": utc_now()})
        )
        return self.read().filter(col("msg_offset") >= start_offset).count()

    def append_sorted(self, df: DataFrame, delivery_id: str) -> None:
        """Append messages atomically and idempotently, as size-bounded files with modification times in offset order."""
        if storage.glob_paths(self.spark, f"{self.path}/{delivery_id}"):
            return
        num_rows, num_bytes = df.agg(count("*"), F.sum(octet_length("payload"))).first()
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, (num_bytes or 0) // MIB
        )
        num_files = max(
            math.ceil(
                (num_bytes or 0) / min(self.batch_bytes_per_core, _SORTED_FILE_BYTES)
            ),
            parallelism,
        )
        with storage.working_folder(
            self.spark, "sorting", f"{self.path}/_pending"
        ) as temp_dir:
            df.repartitionByRange(
                max(min(num_files, num_rows), 1), "msg_offset"
            ).write.parquet(f"{temp_dir}/files")
            part_files = storage.glob_paths(self.spark, f"{temp_dir}/files/part-*")
            storage.touch_files_in_order(
                self.spark, sorted(part_files, key=lambda path: (len(path), path))
            )
            storage.move(self.spark, f"{temp_dir}/files", f"{self.path}/{delivery_id}")

    def in_order(self) -> Topic | None:
        return self if self.files_in_order or not self.batch_bytes_per_core else None

    def saved_start(self, checkpoint_dir: str) -> int | None:
        """Return the start offset saved in ``checkpoint_dir``, or None if the consumer has never been started."""
        offset_text = storage.read_text(self.spark, f"{checkpoint_dir}/first_offset")
        return int(offset_text) if offset_text else None

    def stream(self, start: StartPosition, checkpoint_dir: str) -> DataFrame:
        start_offset = self.saved_start(checkpoint_dir)
        if start_offset is None:
            start_offset = self._first_offset(start)
            storage.write_text(
                self.spark, f"{checkpoint_dir}/first_offset", str(start_offset)
            )

        # Use a glob pattern so the path can be a single file or not exist yet; a plain path must be a directory.
        parent, _, name = self.path.rstrip("/").rpartition("/")
        reader = self.spark.readStream.schema(MESSAGE_COLUMNS).option(
            "recursiveFileLookup", True
        )
        if self.batch_bytes_per_core:
            num_cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", self.batch_bytes_per_core * num_cores
            )
        messages_df = reader.parquet(f"{parent or '.'}/{{{name}}}").filter(
            col("msg_offset") >= start_offset
        )
        return repartition_for_parallelism(
            messages_df, "msg_offset", sized_like=self.read()
        )

    def _first_offset(self, start: StartPosition) -> int:
        if start.mode == "earliest":
            return _MIN_OFFSET
        offset = col("msg_offset")
        candidates = [F.max(offset) + 1, lit(_MIN_OFFSET)]
        if start.mode == "timestamp":
            candidates.insert(
                0,
                F.min(
                    when(col("logged_at") >= timestamp_ntz_literal(start.time), offset)
                ),
            )
        return self.read().agg(coalesce(*candidates)).first()[0]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    Offsets are ordered only within a partition, so jobs that require a total order fail on multi-partition topics.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_messages_per_core: int = 10_000_000
    one_partition: bool = False

    def publish(self, payloads_df: DataFrame) -> int:
        writer = payloads_df.selectExpr("payload AS value").write.format("kafka")
        writer.options(**self._connection(), topic=self.name).save()
        return payloads_df.count()

    def in_order(self) -> Topic | None:
        return replace(self, one_partition=True)

    def stream(self, start: StartPosition, checkpoint_dir: str) -> DataFrame:
        batch_size = (
            self.batch_messages_per_core * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", batch_size
        )
        return self.as_messages(reader.options(**self.reader_options(start)).load())

    def reader_options(self, start: StartPosition) -> dict[str, str]:
        """Return the Kafka reader options. The connector ignores the start position when resuming from a checkpoint."""
        start_options = {"startingOffsets": start.mode}
        if start.mode == "timestamp":
            millis = round(
                as_datetime(start.time).replace(tzinfo=UTC).timestamp() * 1000
            )
            start_options = {
                "startingTimestamp": str(millis),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {**self._connection(), "subscribe": self.name, **start_options}

    def as_messages(self, records_df: DataFrame) -> DataFrame:
        """Convert Kafka records to the message schema shared by all topics."""
        offset = col("offset")
        if self.one_partition:
            partition_error = raise_error(
                f"this job needs offset order, but {self.name} has several partitions"
            )
            offset = when(col("partition") == 0, offset).otherwise(partition_error)
        return records_df.select(
            offset.alias("msg_offset"),
            at_time_zone(col("timestamp")).alias("logged_at"),
            col("value").cast("string").alias("payload"),
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Return a Kafka topic for a ``kafka://SERVERS/NAME`` URI, or a folder-backed topic for any other path."""
    if not uri.startswith("kafka://"):
        return FolderTopic(spark, uri)
    servers, _, name = uri.removeprefix("kafka://").partition("/")
    return KafkaTopic(spark, servers, name)
