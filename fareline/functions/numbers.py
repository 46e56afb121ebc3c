"""Numeric parsing, formatting and arithmetic."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    pmod,
    try_divide,
    try_sum,
    when,
)
from pyspark.sql.types import IntegralType, NumericType

INTEGER_PATTERN = r"^-?\d++\z"
# Allow at most 308 integer digits; longer values can overflow to infinity when cast to double.
DECIMAL_PATTERN = r"^-?(?:\d{1,308}+(?:\.\d*+)?|\.\d++)\z"

_MAX_DECIMAL_PLACES = 340


def finite(number: Column) -> Column:
    """Replace NaN and infinity with null."""
    return when(F.abs(number) <= sys.float_info.max, number)


def rounded_sum(amount: Column, scale: int, divisor: Column | None = None) -> Column:
    """Sum a double column, divide by ``divisor`` if given, and round half up to ``scale`` decimal places.

    Amounts are summed as decimals so that the result does not depend on row order. Amounts that overflow the
    decimal type have no fractional part to lose and are summed as doubles. An overflowing total also uses doubles.
    """

    def apply_divisor(total: Column) -> Column:
        return total if divisor is None else try_divide(total, divisor)

    decimal_amount = amount.try_cast("decimal(38, 15)")
    decimal_sum = F.round(apply_divisor(try_sum(decimal_amount)), scale).cast("double")
    overflow_sum = coalesce(
        apply_divisor(F.sum(when(decimal_amount.isNull(), amount))), lit(0.0)
    )
    return coalesce(decimal_sum + overflow_sum, apply_divisor(F.sum(amount)))


def floor_divide(number: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def parse_number(text: Column, data_type: NumericType) -> Column:
    """Parse a plain decimal such as ``7``, ``-7.00`` or ``.50``. Return null if malformed or invalid for the type.

    A cast alone is too permissive for a typed load: it also accepts ``NaN``, ``1e3``, ``7d`` and padded strings.
    """
    pattern = (
        INTEGER_PATTERN if isinstance(data_type, IntegralType) else DECIMAL_PATTERN
    )
    return when(text.rlike(pattern), text.try_cast(data_type))


def plain_decimal(number: Column) -> Column:
    """Format a double in its shortest non-scientific form: ``7``, ``0.5``, ``10000000``. Negative zero gives ``0``."""
    return call_function(
        "format_number", number + 0.0, lit("0." + "#" * _MAX_DECIMAL_PLACES)
    )
