"""Tests for wall-clock time functions. The session time zone has a DST gap from 02:00 to 03:00 on 10 March 2024."""

from datetime import date

import pytest
from pyspark.sql.functions import struct

from fareline.functions import times
from tests.support import parse_time, evaluate

DST_GAP_TIME = parse_time("2024-03-10 02:30:00")


def test_as_datetime_normalizes_to_naive_datetime():
    assert times.as_datetime(date(2024, 3, 10)) == parse_time("2024-03-10 00:00")
    assert times.as_datetime("2024-03-10T04:30+02:00") == DST_GAP_TIME


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("2019-01-01 00:00:59", "2019-01-01 00:01:01", 1),
        ("2019-01-01 00:00:01", "2019-01-01 00:00:59", 0),
        ("2019-01-01 00:01:01", "2019-01-01 00:00:59", -1),
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00", 1),
        ("2024-03-10 01:30:00", "2024-03-10 03:30:00", 120),
    ],
)
def test_counts_minute_boundaries(spark, start, end, minutes):
    minute_diff = times.count_minute_boundaries(
        times.timestamp_ntz_literal(start), times.timestamp_ntz_literal(end)
    )
    assert spark.range(1).select(minute_diff).first()[0] == minutes


def test_epoch_millis_rounds_down_and_round_trips(spark):
    inputs = [
        parse_time("1969-12-31 23:59:59.9995"),
        parse_time("1970-01-01 00:00:01"),
        DST_GAP_TIME,
        None,
    ]
    millis = evaluate(spark, times.epoch_millis, inputs, "TIMESTAMP_NTZ")
    assert millis == [-1, 1000, 1_710_037_800_000, None]
    assert evaluate(spark, times.from_epoch_millis, millis, "BIGINT") == [
        parse_time("1969-12-31 23:59:59.999"),
        *inputs[1:],
    ]


def test_from_epoch_millis_returns_null_when_out_of_range(spark):
    assert evaluate(
        spark, times.from_epoch_millis, [2**63 - 1, -(2**63)], "BIGINT"
    ) == [None, None]


def test_converts_instants_to_target_time_zone(spark):
    def convert_to_zone(zone):
        return evaluate(
            spark,
            lambda t: times.at_time_zone(times.as_instant(t), zone),
            [DST_GAP_TIME],
            "TIMESTAMP_NTZ",
        )

    assert convert_to_zone("UTC") == [DST_GAP_TIME]
    assert convert_to_zone("Asia/Tokyo") == [parse_time("2024-03-10 11:30")]


def test_format_timestamp_drops_fractional_seconds(spark):
    inputs = [parse_time("2024-03-10 02:30:00.75"), parse_time("0999-01-01")]
    formatted = evaluate(
        spark,
        lambda timestamp: times.format_timestamp(timestamp, "T"),
        inputs,
        "TIMESTAMP_NTZ",
    )
    assert formatted == ["2024-03-10T02:30:00", "0999-01-01T00:00:00"]


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    invalid = [
        "2021-02-29 00:00:00",
        "2021-01-01T00:00:00",
        "2021-1-1 0:00:00",
        "2021-01-01",
        "2021-01-01 00:00:60",
    ]
    invalid += [
        "2021-01-01 00:00:00\n",
        " 2021-01-01 00:00:00",
        "0000-01-01 00:00:00",
        "",
        None,
    ]
    parsed = evaluate(
        spark, times.parse_time, ["2024-03-10 02:30:00", *invalid], "STRING"
    )
    assert parsed == [DST_GAP_TIME] + [None] * len(invalid)


def test_parse_instant_requires_time_zone(spark):
    texts = [
        "2024-03-10T02:30:00Z",
        "2024-03-09T21:30-05:00",
        "2024-03-10T04:30:00.0+0200",
        "2024-03-10T02:30:00",
    ]
    assert evaluate(spark, times.parse_instant, texts, "STRING") == [
        DST_GAP_TIME
    ] * 3 + [None]


def test_intervals_include_start_and_exclude_end(spark):
    def classify_timestamp(timestamp):
        return struct(
            times.in_interval(timestamp, "2019-01-01", "2019-02-01"),
            times.month_of(timestamp),
        )

    inputs = [
        parse_time("2018-12-31 23:59:59.999999"),
        parse_time("2019-01-01"),
        parse_time("2019-02-01"),
    ]
    expected = [
        (False, date(2018, 12, 1)),
        (True, date(2019, 1, 1)),
        (False, date(2019, 2, 1)),
    ]
    assert evaluate(spark, classify_timestamp, inputs, "TIMESTAMP_NTZ") == expected
