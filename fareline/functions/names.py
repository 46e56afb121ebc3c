"""Helpers for column naming and SQL quoting."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_WORD_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|[\W_]+")


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Reference a column by its exact name, without treating dots as nested field access."""
    return expr(quote_identifier(name))


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``PULocationID`` to ``pu_location_id``."""
    return "_".join(word.lower() for word in _WORD_BOUNDARY.split(name) if word)


def snake_case_columns(
    df: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename every column to snake case, raising ``ValueError`` on name collisions.

    ``overrides`` maps lowercase source names to target names, for cases where word boundaries cannot be inferred.
    """
    new_names = [
        (overrides or {}).get(name.lower(), snake_case(name)) for name in df.columns
    ]
    collisions = sorted(name for name, count in Counter(new_names).items() if count > 1)
    if collisions:
        raise ValueError(f"several columns would be named {', '.join(collisions)}")
    return df.toDF(*new_names)
