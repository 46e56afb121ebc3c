"""Tests for row hashes and surrogate keys."""

from hashlib import md5

from fareline.functions.hashing import row_hash_binary, row_hash_hex, surrogate_key
from fareline.operators.frames import create_literal_df
from tests.support import parse_time


def test_row_hash_is_md5_of_concatenated_fields(spark):
    trips = [(2, parse_time("2024-03-10 02:30:00.5"), None, 7.0, 0.5)]
    df = create_literal_df(
        spark,
        trips,
        "vendor INT, pickup TIMESTAMP_NTZ, zone STRING, fare DOUBLE, miles DOUBLE",
    )
    expected = md5(b"22024-03-10 02:30:0070.5")
    hashes = df.select(
        row_hash_hex(df.schema.fields), row_hash_binary(df.schema.fields)
    ).first()
    assert hashes == (expected.hexdigest(), expected.digest())


def test_separator_prevents_concatenation_collisions(spark):
    df = create_literal_df(spark, [(1, 23), (12, 3)], "origin INT, destination INT")
    assert df.select(row_hash_hex(df.schema.fields)).distinct().count() == 1
    assert df.select(row_hash_hex(df.schema.fields, "|")).distinct().count() == 2


def test_surrogate_keys_are_unique_for_distinct_inputs(spark):
    pairs = [("1", "23"), ("12", "3"), ("", None), (None, ""), (None, None), ("", "")]
    keys = (
        create_literal_df(spark, pairs, "a STRING, b STRING")
        .select(surrogate_key(["a", "b"]))
        .collect()
    )
    assert len(set(keys)) == len(pairs)
    assert {len(key) for (key,) in keys} == {32}
