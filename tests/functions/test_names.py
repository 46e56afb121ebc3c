"""Tests for column name normalization and SQL quoting."""

import pytest

from fareline.functions import names


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("PULocationID", "pu_location_id"),
        ("VendorID", "vendor_id"),
        ("Trip_Pickup_DateTime", "trip_pickup_date_time"),
        (" Fare  amt.", "fare_amt"),
        ("already_snake", "already_snake"),
    ],
)
def test_snake_case(name, expected):
    assert names.snake_case(name) == expected


def test_known_names_match_case_insensitively(spark):
    df = spark.range(1).selectExpr("1 AS VENDORID", "2 AS TipAmt")
    assert names.snake_case_columns(df, {"vendorid": "vendor_id"}).columns == [
        "vendor_id",
        "tip_amt",
    ]


def test_rejects_colliding_column_names(spark):
    with pytest.raises(ValueError, match="tip_amt"):
        names.snake_case_columns(
            spark.range(1).selectExpr("1 AS TipAmt", "2 AS tip_amt")
        )


def test_quoting_escapes_special_characters(spark):
    text = "a.b `c` 'd' \\"
    df = spark.sql(f"SELECT {names.sql_string(text)} AS {names.quote_identifier(text)}")
    assert df.select(names.column(text)).first()[0] == text
