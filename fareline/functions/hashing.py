"""Row hashes and surrogate keys for rows without a natural key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    lit,
    md5,
    unhex,
)
from pyspark.sql.types import FractionalType, StructField, TimestampNTZType

from fareline.functions.numbers import plain_decimal
from fareline.functions.times import format_timestamp


def row_hash_hex(fields: Sequence[StructField], separator: str = "") -> Column:
    """Return the hex MD5 of the fields concatenated as strings, treating null as an empty string.

    Without a separator, different rows can collide, such as zones (1, 23) and (12, 3). That is the
    default because existing tables are keyed by it; pass a separator for new tables.
    """
    return md5(
        concat_ws(
            separator, *(coalesce(_field_to_string(field), lit("")) for field in fields)
        )
    )


def row_hash_binary(fields: Sequence[StructField], separator: str = "") -> Column:
    """Return :func:`row_hash_hex` as a 16-byte binary value."""
    return unhex(row_hash_hex(fields, separator))


def surrogate_key(columns: Sequence[Column | str]) -> Column:
    """Build a 32-character hex surrogate key from ``columns``. Nulls and empty strings hash differently."""
    key_parts = (
        coalesce(concat(lit("="), call_function("string", col)), lit(""))
        for col in columns
    )
    return md5(concat_ws("\x1f", *key_parts))


def _field_to_string(field: StructField) -> Column:
    col = F.col(field.name)
    if isinstance(field.dataType, TimestampNTZType):
        return format_timestamp(col)
    if isinstance(field.dataType, FractionalType):
        return plain_decimal(col.cast("double"))
    return col.cast("string")
