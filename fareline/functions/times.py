"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

Spark's ``date_format``, ``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` first convert these values to
the session time zone, which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    convert_timezone,
    expr,
    lit,
    regexp_replace,
    replace,
    substring_index,
    timestamp_add,
    timestamp_millis,
    trunc,
    unix_micros,
    when,
)

DateTimeLike = str | date | datetime

# Bounds of the supported date range, 0001-01-01 to 9999-12-31, in seconds since the Unix epoch.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_INSTANT_PATTERN = rf"^{_DATE_PATTERN}T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"


def as_datetime(value: DateTimeLike) -> datetime:
    """Convert an ISO string, date or datetime to a naive datetime. Timezone-aware values are normalized to UTC."""
    time = datetime.fromisoformat(str(value))
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def timestamp_ntz_literal(value: DateTimeLike) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(as_datetime(value).isoformat(" ")).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that it stays constant when a plan is re-executed."""
    return timestamp_ntz_literal(datetime.now(UTC))


def in_interval(time: Column, start: DateTimeLike, end: DateTimeLike) -> Column:
    """Check whether ``start <= time < end``."""
    return (time >= timestamp_ntz_literal(start)) & (time < timestamp_ntz_literal(end))


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration // timedelta(microseconds=1)} microseconds"


def date_of(time: Column) -> Column:
    """Return the date part of a timestamp."""
    return time.cast("date")


def month_of(time: Column) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(date_of(time), "month")


def epoch_seconds(time: Column) -> Column:
    """Return whole seconds since the Unix epoch, dropping fractional seconds."""
    return _units_since_calendar_start(time, "INTERVAL '1' SECOND") + _MIN_EPOCH_SECONDS


def epoch_millis(time: Column) -> Column:
    """Return whole milliseconds since the Unix epoch, interpreting the timestamp as UTC."""
    return (
        _units_since_calendar_start(time, "INTERVAL '0.001' SECOND")
        + _MIN_EPOCH_SECONDS * 1000
    )


def epoch_micros(time: Column) -> Column:
    """Return microseconds since the Unix epoch, interpreting the timestamp as UTC."""
    return (
        _units_since_calendar_start(time, "INTERVAL '0.000001' SECOND")
        + _MIN_EPOCH_SECONDS * 1_000_000
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``. Return null outside the years 1 to 9999."""
    in_range = millis.between(
        _MIN_EPOCH_SECONDS * 1000, _MAX_EPOCH_SECONDS * 1000 + 999
    )
    return when(
        in_range,
        timestamp_add("MILLISECOND", millis, timestamp_ntz_literal("1970-01-01")),
    )


def as_instant(time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that watermarks accept."""
    return timestamp_millis(epoch_millis(time))


def at_time_zone(instant: Column, time_zone: str = "UTC") -> Column:
    """Convert an instant to a local ``timestamp_ntz`` in ``time_zone``."""
    utc_time = timestamp_add(
        "MICROSECOND", unix_micros(instant), timestamp_ntz_literal("1970-01-01")
    )
    return (
        utc_time
        if time_zone == "UTC"
        else convert_timezone(lit("UTC"), lit(time_zone), utc_time)
    )


def count_minute_boundaries(start: Column, end: Column) -> Column:
    """Count the minute boundaries crossed from ``start`` to ``end``, e.g. 00:00:59 to 00:01:01 gives 1."""
    minute = "INTERVAL '1' MINUTE"
    return _units_since_calendar_start(end, minute) - _units_since_calendar_start(
        start, minute
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional seconds."""
    return call_function("div", end - start, expr("INTERVAL '0.000001' SECOND")) / 1e6


def format_timestamp(time: Column, separator: str = " ") -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, with ``separator`` after the date and no fractional seconds."""
    text = substring_index(time.cast("string"), ".", 1)
    return text if separator == " " else replace(text, lit(" "), lit(separator))


def parse_time(text: Column, separator: str = " ") -> Column:
    """Parse the output of :func:`format_timestamp`. Return null for other formats and invalid timestamps."""
    return when(
        text.rlike(rf"^{_DATE_PATTERN}{separator}\d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string ending in Z or an offset to a UTC ``timestamp_ntz``. Return null for other input."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)([Z+-])", "$1:00$2")
    instant = coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return when(text.rlike(_INSTANT_PATTERN), at_time_zone(instant))


def _units_since_calendar_start(time: Column, unit: str) -> Column:
    """Count whole units since 0001-01-01. Using this origin makes pre-1970 timestamps round down too."""
    return call_function("div", time - timestamp_ntz_literal("0001-01-01"), expr(unit))
