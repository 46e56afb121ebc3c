"""Tests for JDBC reads and writes against an embedded database."""

import math

import pytest

from fareline.operators.frames import create_literal_df
from fareline.sources.jdbc import Database
from tests.support import parse_time, collect_rows

COLUMNS = "zone BIGINT, note STRING, pickup TIMESTAMP_NTZ, fare DOUBLE"
ROWS = [
    (1, "", parse_time("2024-03-10 02:30:00.000001"), 0.1),
    (50, " é ", None, None),
    (None, None, parse_time("1969-01-01"), -1.0),
]


def test_replace_overwrites_table_and_round_trips_values(spark, database):
    database.replace(create_literal_df(spark, [(1,)], "other INT"), "trips")
    assert database.replace(create_literal_df(spark, ROWS, COLUMNS), "trips") == len(
        ROWS
    )
    assert collect_rows(database.read("trips", split_by="zone")) == ROWS


def test_non_finite_numbers_are_written_as_null(spark, database):
    database.write(
        create_literal_df(spark, [(math.nan,), (-math.inf,)], "fare DOUBLE"), "fares"
    )
    assert collect_rows(database.read("fares")) == [(None,), (None,)]


def test_replace_retries_write_that_duplicated_rows(spark, database, monkeypatch):
    original_write = Database.write
    copies_per_attempt = [2, 1]

    def write_with_duplicates(self, df, table):
        original_write(
            self, df if copies_per_attempt.pop(0) == 1 else df.union(df), table
        )

    monkeypatch.setattr(Database, "write", write_with_duplicates)
    assert (
        database.replace(create_literal_df(spark, ROWS, COLUMNS), "trips")
        == database.count("trips")
        == len(ROWS)
    )


def test_execute_rolls_back_transaction_on_failure(spark, database):
    database.write(create_literal_df(spark, ROWS, COLUMNS), "trips")
    with pytest.raises(Exception, match="ABSENT"):
        database.execute("DELETE FROM trips", "DELETE FROM absent")
    assert database.count("trips") == len(ROWS)


def test_repr_hides_credentials(spark):
    # The URL and password are dummy values.
    assert "hunter" not in repr(
        Database(
            spark, "jdbc:postgresql://host/db?password=hunter", {"password": "hunter"}
        )
    )
