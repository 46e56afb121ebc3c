"""Tests for sessions and per-message watermarks against pure-Python reference implementations."""

import random
from datetime import timedelta

import pytest

from fareline.operators.frames import create_literal_df
from fareline.operators.lateness import (
    WatermarkedWindows,
    closing_offsets,
    drop_late_events,
    with_lag,
)
from tests.support import parse_time, in_order, collect_rows, collect_values

SESSION_GAP = timedelta(minutes=5)
EPOCH = parse_time("1970-01-01")


def seconds_after_epoch(seconds):
    return EPOCH + timedelta(seconds=seconds)


def compute_expected_sessions(events):
    sessions = []
    for zone, time in in_order(events):
        if sessions and sessions[-1][2] == zone and time <= sessions[-1][1]:
            sessions[-1] = (
                sessions[-1][0],
                time + SESSION_GAP,
                zone,
                sessions[-1][3] + 1,
            )
        else:
            sessions.append((time, time + SESSION_GAP, zone, 1))
    return in_order(sessions)


@pytest.fixture(params=[1, 100_000], ids=["dense", "across blocks"])
def arrivals(request):
    """Return (offset, epoch seconds) pairs with some out-of-order events, either dense or spanning many blocks."""
    rng = random.Random(5)
    return [
        (i * request.param, (i - 100 + rng.randrange(-20, 5)) * request.param)
        for i in range(300)
    ]


def make_events_df(spark, arrivals):
    rows = [(offset, seconds_after_epoch(seconds)) for offset, seconds in arrivals]
    return create_literal_df(
        spark, rows, "msg_offset BIGINT, time TIMESTAMP_NTZ"
    ).repartition(4)


def test_drops_events_arriving_after_watermark_closes_window(spark, arrivals):
    on_time_offsets = []
    max_event_time = float("-inf")
    for offset, seconds in arrivals:
        if seconds // 10 * 10 + 10 > max_event_time - 5:
            on_time_offsets.append(offset)
        max_event_time = max(max_event_time, seconds)

    events_df = WatermarkedWindows(timedelta(seconds=10), timedelta(seconds=5)).assign(
        make_events_df(spark, arrivals), "time"
    )
    assert 0 < len(on_time_offsets) < len(arrivals)
    assert (
        collect_values(
            drop_late_events(events_df, closing_offsets(events_df)), "msg_offset"
        )
        == on_time_offsets
    )


def test_lag_is_measured_from_running_max_event_time(spark, arrivals):
    lags = [
        (offset, max(s for _, s in arrivals[: i + 1]) - seconds)
        for i, (offset, seconds) in enumerate(arrivals)
    ]
    assert (
        collect_rows(
            with_lag(make_events_df(spark, arrivals), "time"),
            "msg_offset",
            "lag_seconds",
        )
        == lags
    )


def test_rejects_zero_window_size():
    with pytest.raises(ValueError, match="size"):
        WatermarkedWindows(timedelta(0), timedelta(0))
