"""Compute multiple labelled aggregates in a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per entry in ``row_specs``. Each entry maps the same column names to literals and aggregates.

    This avoids a union of aggregations, which would scan ``df`` once per entry. Every output row is returned even
    if ``df`` is empty.
    """
    row_structs = [
        struct(*(expr.alias(name) for name, expr in spec.items())) for spec in row_specs
    ]
    return df.agg(array(*row_structs).alias("lines")).select(inline("lines"))
