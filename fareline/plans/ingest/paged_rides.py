"""Load rides from a paginated API and compute summary metrics."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from fareline.functions.names import snake_case_columns
from fareline.functions.numbers import rounded_sum
from fareline.functions.times import date_of, parse_instant
from fareline.operators.json_records import json_string, with_parsed_json
from fareline.sources.paged_api import PageSource, read_pages
from fareline.warehouse import Warehouse

log = logging.getLogger(__name__)

# Payment_Type is read as VARIANT because a STRING field would silently coerce numbers to strings.
_RIDE_SCHEMA = """STRUCT<
    Trip_Pickup_DateTime STRING, Trip_Dropoff_DateTime STRING, Payment_Type VARIANT, Passenger_Count BIGINT,
    Trip_Distance DOUBLE, Fare_Amt DOUBLE, Tip_Amt DOUBLE, Total_Amt DOUBLE>"""


def parse_rides(records: DataFrame) -> DataFrame:
    """Parse API records into rides with snake_case columns and UTC timestamps. Missing or wrongly typed fields are null."""
    rides = with_parsed_json(records, "ride", col("record"), _RIDE_SCHEMA).select(
        "feed_id", "page_no", "record_no", "ride.*"
    )
    timestamps = {
        name: parse_instant(col(name))
        for name in ("Trip_Pickup_DateTime", "Trip_Dropoff_DateTime")
    }
    return snake_case_columns(
        rides.withColumns(
            {**timestamps, "Payment_Type": json_string(col("Payment_Type"))}
        )
    )


def load_rides(warehouse: Warehouse, source: PageSource) -> DataFrame:
    """Overwrite the ``rides`` table with the records from all feeds and return it.

    Feeds that ended on a missing or malformed page may be incomplete and are recorded in ``ride_feed_faults``.
    """
    pages = read_pages(source)
    failed_feed_count = warehouse.store(
        "ride_feed_faults", pages.endings.filter("ending != 'empty'")
    ).count()
    if failed_feed_count:
        log.warning(
            "%d feeds ended on a missing or broken page; see ride_feed_faults",
            failed_feed_count,
        )
    return warehouse.store("rides", parse_rides(pages.records))


def get_pickup_date_range(rides: DataFrame) -> DataFrame:
    """Return the earliest and latest pickup dates in UTC."""
    pickup_date = date_of(col("trip_pickup_date_time"))
    return rides.agg(
        F.min(pickup_date).alias("start_date"), F.max(pickup_date).alias("end_date")
    )


def payment_percentage(payment_type: str) -> Column:
    """Return an aggregate expression for the percentage of rides exactly matching ``payment_type``, to two decimal places."""
    match_count = count_if(col("payment_type") == payment_type).cast("decimal(20, 0)")
    return F.round(try_divide(match_count * 100, count("*")), 2).cast("double")


def tip_total() -> Column:
    """Return an aggregate expression for the exact sum of tips, rounded to two decimal places."""
    return rounded_sum(col("tip_amt"), 2)
