"""Lookup joins and null-safe semi and anti joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from fareline.functions.names import column
from fareline.operators.frames import MIB, estimated_bytes

BROADCAST_LIMIT_BYTES = 16 * MIB


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint only if the estimated size is within ``limit_bytes``.

    Anything larger uses a shuffle join, where adaptive execution splits skewed partitions.
    """
    return broadcast(df) if estimated_bytes(df) <= limit_bytes else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join to a lookup table, broadcasting it if small to avoid shuffling ``df`` on a skewed key."""
    return df.join(broadcast_if_small(lookup), on, how)


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key has no null-safe match in ``other``."""
    return _null_safe_key_join(df, other, keys, "left_anti")


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key has a null-safe match in ``other``."""
    return _null_safe_key_join(df, other, keys, "left_semi")


def _null_safe_key_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_other_key_{position}" for position, key in enumerate(keys)}
    # Semi and anti joins can only split skewed partitions on the left side, so deduplicate the right side's keys first.
    other_keys = other.select(
        *(column(key).alias(alias) for key, alias in aliases.items())
    ).distinct()
    return df.join(
        other_keys,
        [column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()],
        how,
    )
