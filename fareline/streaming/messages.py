"""JSON encoding and decoding of yellow and green ride messages, for both streaming and batch DataFrames."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    json_object_keys,
    lit,
    size,
    when,
)

from fareline.functions.numbers import finite
from fareline.functions.times import (
    epoch_millis,
    from_epoch_millis,
    parse_time,
    format_timestamp,
)
from fareline.operators.frames import with_column_evaluated_once
from fareline.operators.json_records import json_object, with_parsed_json

_LOCATIONS = ("PULocationID", "DOLocationID")


@dataclass(frozen=True)
class MessageFormat:
    """A message schema, as JSON keys grouped by value type. Keys match trip column names case-insensitively.

    The first entry in ``times`` is the event time. Timestamps are serialized as epoch milliseconds or ISO strings.
    """

    times: tuple[str, ...]
    times_as_millis: bool
    amounts: tuple[str, ...]
    counts: tuple[str, ...] = ()

    @property
    def keys(self) -> tuple[str, ...]:
        """All JSON keys in a message."""
        return *self.times, *_LOCATIONS, *self.counts, *self.amounts

    def can_encode(self) -> Column:
        """Return a predicate that is true when a trip's required timestamps and locations are all non-null."""
        return reduce(
            and_, (col(name).isNotNull() for name in (*self.times, *_LOCATIONS))
        )

    def encode(self) -> Column:
        """Serialize a trip to a JSON payload. Missing counts become 0, and missing or infinite amounts become null."""
        values = {name: col(name) for name in self.keys}
        for name in self.times:
            values[name] = (
                epoch_millis(values[name])
                if self.times_as_millis
                else format_timestamp(values[name], "T")
            )
        values |= {name: coalesce(name, lit(0)) for name in self.counts}
        values |= {name: finite(col(name)) for name in self.amounts}
        return json_object(*(value.alias(name) for name, value in values.items()))

    def decode(self, messages_df: DataFrame, location_type: str = "INT") -> DataFrame:
        """Parse the payload into lowercase columns, plus ``event_time`` and an ``is_object`` flag for JSON objects."""
        field_types = {
            **dict.fromkeys(self.times, "BIGINT" if self.times_as_millis else "STRING"),
            **dict.fromkeys(_LOCATIONS, location_type),
            **dict.fromkeys(self.counts, "INT"),
            **dict.fromkeys(self.amounts, "DOUBLE"),
        }
        fields_ddl = ", ".join(
            f"{name} {type_name}" for name, type_name in field_types.items()
        )
        ride = col("_ride")
        raw_time = ride[self.times[0]]
        return with_parsed_json(
            messages_df, "_ride", col("payload"), f"STRUCT<{fields_ddl}>"
        ).select(
            *messages_df.columns,
            *(ride[name].alias(name.lower()) for name in field_types),
            (
                from_epoch_millis(raw_time)
                if self.times_as_millis
                else parse_time(raw_time, "T")
            ).alias("event_time"),
            ride.isNotNull().alias("is_object"),
        )

    def events(self, messages_df: DataFrame) -> DataFrame:
        """Return the decoded messages that have a valid event time."""
        return self.decode(messages_df).filter(col("event_time").isNotNull())

    def validate(self, messages_df: DataFrame) -> DataFrame:
        """Decode messages and add a failure ``reason``: malformed, missing_key, extra_key, or null if valid."""
        decoded_df = with_column_evaluated_once(
            self.decode(messages_df), "_keys", json_object_keys("payload")
        )
        has_all = reduce(and_, (array_contains("_keys", key) for key in self.keys))
        has_extra = (size("_keys") > len(self.keys)) & (
            size(array_distinct("_keys")) > len(self.keys)
        )
        reason = (
            when(~col("is_object"), "malformed")
            .when(~has_all, "missing_key")
            .when(has_extra, "extra_key")
        )
        return decoded_df.withColumn("reason", reason).drop("_keys")


YELLOW_RIDE = MessageFormat(
    ("tpep_pickup_datetime",),
    times_as_millis=True,
    amounts=("trip_distance", "total_amount"),
)
GREEN_RIDE = MessageFormat(
    ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    times_as_millis=False,
    amounts=("trip_distance", "tip_amount", "total_amount"),
    counts=("passenger_count",),
)
FORMATS = {"yellow": YELLOW_RIDE, "green": GREEN_RIDE}
