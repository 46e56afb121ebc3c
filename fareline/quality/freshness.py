"""Source freshness checks based on the age of the latest row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fareline.functions.times import (
    DateTimeLike,
    seconds_between,
    timestamp_ntz_literal,
)


def grade_freshness(
    source_name: str,
    df: DataFrame,
    time_column: str,
    as_of: DateTimeLike,
    warn_hours: float = 24,
    error_hours: float = 48,
) -> DataFrame:
    """Return one row: ``source_name``, the ``newest`` timestamp, ``age_hours`` and ``status`` (pass, warn or error).

    A source with no non-null timestamps has status error. A future timestamp has a negative age and passes.
    """
    age = seconds_between(col("newest"), timestamp_ntz_literal(as_of)) / 3600
    status = (
        when(age.isNull() | (age > error_hours), "error")
        .when(age > warn_hours, "warn")
        .otherwise("pass")
    )
    return df.agg(F.max(time_column).alias("newest")).select(
        lit(source_name).alias("source_name"),
        "newest",
        age.alias("age_hours"),
        status.alias("status"),
    )
