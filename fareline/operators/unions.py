"""Union DataFrames by column name, including those with different schemas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    NullType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from fareline.functions.names import column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def union_diagonal(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by case-insensitive column name, filling missing columns with null.

    Numeric types are widened and dates are promoted to timestamps as needed. Columns with any other type conflict
    are cast to string, so no value is lost.
    """
    dfs = list(dfs)
    families_by_column = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            families_by_column[field.name.lower()].add(_type_family(field.dataType))
    conflicting_columns = {
        name
        for name, families in families_by_column.items()
        if len(families - {NullType}) > 1
    }
    aligned_dfs = (
        df.withColumns(
            {
                name: column(name).cast("string")
                for name in df.columns
                if name.lower() in conflicting_columns
            }
        )
        for df in dfs
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aligned_dfs
    )


def _type_family(data_type: DataType) -> type:
    if isinstance(data_type, NumericType):
        return NumericType
    if isinstance(data_type, DateType | TimestampNTZType | TimestampType):
        return TimestampType
    return type(data_type)
