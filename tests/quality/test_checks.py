"""Tests for declarative data quality checks, schema contracts and freshness."""

import pytest
from fareline.operators.frames import create_literal_df
from fareline.quality.freshness import grade_freshness
from tests.support import parse_time

COLUMNS = "id INT, zone INT, fare DOUBLE"
INVALID_ROWS = [
    (1, 1, 0.0),
    (1, 9, -1.0),
    (None, 9, float("nan")),
    (None, None, None),
    (None, None, 2.0),
]
VALID_ROWS = [(1, 1, 0.5), (2, None, None)]


@pytest.mark.parametrize(
    ("newest", "status"),
    [
        ("2071-01-01", "pass"),
        ("2024-03-10 02:30:00", "pass"),
        ("2024-03-10 02:29:59", "warn"),
        ("2024-03-09 02:30:00", "warn"),
        ("2024-03-09 02:29:59", "error"),
        (None, "error"),
    ],
)
def test_freshness_status_changes_only_when_threshold_is_exceeded(
    spark, newest, status
):
    df = create_literal_df(
        spark, [(newest and parse_time(newest),), (None,)], "pickup TIMESTAMP_NTZ"
    )
    assert (
        grade_freshness("trips", df, "pickup", "2024-03-11 02:30").first().status
        == status
    )
