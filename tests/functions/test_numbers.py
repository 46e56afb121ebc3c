"""Tests for numeric parsing, formatting and arithmetic."""

import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, count
from pyspark.sql.types import DecimalType, DoubleType, IntegerType

from fareline.functions import numbers
from fareline.operators.frames import create_literal_df
from tests.support import evaluate


def parse_numbers(spark, number_type, texts):
    return evaluate(
        spark, lambda text: numbers.parse_number(text, number_type), texts, "STRING"
    )


def test_parses_plain_decimals(spark):
    assert parse_numbers(spark, DoubleType(), ["7", "-7.00", ".50", "7.", "007"]) == [
        7,
        -7,
        0.5,
        7,
        7,
    ]
    assert parse_numbers(spark, DecimalType(18, 3), ["1.0005", "-1.0005"]) == [
        Decimal("1.001"),
        Decimal("-1.001"),
    ]


def test_parse_number_is_stricter_than_cast(spark):
    texts = [
        "NaN",
        "Infinity",
        "1e3",
        "7d",
        " 7",
        "7\n",
        "+7",
        ".",
        "-",
        "",
        "9" * 400,
        None,
    ]
    assert parse_numbers(spark, DoubleType(), texts) == [None] * len(texts)


def test_integer_parsing_rejects_overflow_and_decimals(spark):
    assert parse_numbers(
        spark, IntegerType(), ["-2147483648", "2147483648", "1.0"]
    ) == [-(2**31), None, None]


def test_formats_doubles_without_scientific_notation(spark):
    values = [7.0, 0.5, -0.0, -12.34, 1e7, 1.5e22, 5e-7, None]
    expected = [
        "7",
        "0.5",
        "0",
        "-12.34",
        "10000000",
        "15" + "0" * 21,
        "0.0000005",
        None,
    ]
    assert evaluate(spark, numbers.plain_decimal, values, "DOUBLE") == expected


def test_finite_returns_null_for_nan_and_infinity(spark):
    assert evaluate(
        spark, numbers.finite, [math.nan, math.inf, -math.inf, -1.5], "DOUBLE"
    ) == [None] * 3 + [-1.5]


def test_floor_divide_rounds_down(spark):
    assert evaluate(
        spark, lambda n: numbers.floor_divide(n, 10), [-11, -10, -1, 0, 19], "BIGINT"
    ) == [-2, -1, -1, 0, 1]


@pytest.mark.parametrize(
    ("amounts", "total", "mean"),
    [
        ([0.1, 0.2, 1e15, -1e15, None], 0.3, 0.08),
        ([1e24, 10.0], 1e24, 5e23),
        ([1e24, 3.005, -1e24], 3.01, 1.0),
        ([9e22, 9e22], 1.8e23, 9e22),
        ([1e300], 1e300, 1e300),
        ([None], None, None),
    ],
)
def test_rounded_sum_is_exact_and_handles_large_values(spark, amounts, total, mean):
    amount = col("amount")
    result_df = create_literal_df(spark, zip(amounts), "amount DOUBLE").agg(
        numbers.rounded_sum(amount, 2), numbers.rounded_sum(amount, 2, count(amount))
    )
    assert tuple(result_df.first()) == (total, mean)
