"""Date partitioning, and helpers for partition folder names and SQL clauses."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql.types import StructField

from fareline.functions.names import column, quote_identifier, sql_string
from fareline.functions.times import DateTimeLike, as_datetime, date_of, month_of

# A partition is identified by its value as a string; None identifies the null partition.
PartitionValue = str | None

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DatePartition:
    """Partitioning by the day or month of ``time_column``, stored in the derived date column ``name``."""

    name: str
    time_column: str
    grain: Literal["day", "month"] = "day"

    def value(self) -> Column:
        """Return the expression that derives a row's partition date."""
        return (month_of if self.grain == "month" else date_of)(
            column(self.time_column)
        )

    def containing(self, timestamp: DateTimeLike) -> date:
        """Return the date of the partition that contains ``timestamp``."""
        day = as_datetime(timestamp).date()
        return day.replace(day=1) if self.grain == "month" else day


def parse_partition_folder(folder_name: str) -> PartitionValue:
    """Parse the partition value from a Hive-style folder name such as ``day=2024-03-01``."""
    raw_value = folder_name.partition("=")[2]
    return None if raw_value == _HIVE_DEFAULT_PARTITION else unquote(raw_value)


def build_partition_clause(column_name: str, partition: PartitionValue) -> str:
    """Build the SQL ``PARTITION`` clause for a single partition."""
    return f"PARTITION ({quote_identifier(column_name)} = {'NULL' if partition is None else sql_string(partition)})"


def build_partition_filter(
    field: StructField, partitions: Collection[PartitionValue]
) -> str:
    """Build a SQL predicate on the partition column that selects exactly the given partitions."""
    name = quote_identifier(field.name)
    data_type = field.dataType.simpleString()
    values = ", ".join(
        f"CAST({sql_string(value)} AS {data_type})"
        for value in partitions
        if value is not None
    )
    predicate = f"{name} IN ({values})" if values else "false"
    return f"{predicate} OR {name} IS NULL" if None in partitions else predicate
