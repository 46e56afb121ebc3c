"""Tests for strict JSON parsing. Payloads are synthetic, and the invalid ones are intentionally malformed."""

from pyspark.sql.functions import col

from fareline.operators.frames import create_literal_df
from fareline.operators.json_records import json_object, with_parsed_json
from tests.support import evaluate


def decode_json(spark, *payloads):
    df = create_literal_df(spark, enumerate(payloads), "place INT, text STRING")
    parsed_df = with_parsed_json(
        df, "value", col("text"), "STRUCT<zone INT, fare DOUBLE>"
    )
    return [row.value for row in parsed_df.orderBy("place").collect()]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    zones = ('"7"', "7.5", "3000000000", "true", "[7]", '{"zone": 7}', "null")
    assert decode_json(
        spark, *(f'{{"zone": {zone}, "fare": 2}}' for zone in zones)
    ) == [(None, 2.0)] * len(zones)


def test_keys_match_exactly(spark):
    assert decode_json(spark, '{"Zone": 1, "fare": 1e1, "other": {}}', "{}") == [
        (None, 10.0),
        (None, None),
    ]


def test_returns_null_unless_payload_is_single_valid_object(spark):
    payloads = (
        None,
        "",
        "null",
        "7",
        "[]",
        '[{"zone": 1}]',
        '{"zone": 1',
        '{"zone": 1,}',
        '{"zone": 1}}',
        "{},{}",
    )
    payloads += (
        "{'zone': 1}",
        '{"fare": NaN}',
        '{"zone": 01}',
        '{"zone": 1} x',
        '{"zone": 1}]',
        '{"zone": 1},null]',
    )
    payloads += (
        '{"zone": 1}],"x":[1',
        '{"zone": 1},0],"x":[1',
        '{"zone": 1},"x":1',
        r'{"fare": "\u12", "zone": 1}',
    )
    assert decode_json(spark, *payloads) == [None] * len(payloads)


def test_null_fields_are_serialized(spark):
    assert evaluate(spark, json_object, [None, 1], "INT") == [
        '{"value":null}',
        '{"value":1}',
    ]
