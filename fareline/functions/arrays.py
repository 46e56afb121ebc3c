"""Helpers for Spark's array functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    lit,
    sequence,
    sort_array,
    transform,
    when,
    zip_with,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. In an array function, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def histogram(values: Column, num_bins: int) -> Column:
    """Count the occurrences of each integer from 0 to ``num_bins - 1`` in an array, without a shuffle.

    All values must be in that range. They are mapped to odd numbers and sorted with even bin edges, so each
    count is the number of elements between consecutive edges.
    """
    bin_edges = sequence(lit(0), lit(2 * num_bins), lit(2))
    merged = sort_array(concat(transform(values, lambda x: 2 * x + 1), bin_edges))
    indices = array_compact(
        transform(merged, lambda x, i: when(x.bitwiseAND(1) == 0, i))
    )
    return let(
        indices,
        lambda xs: zip_with(
            F.slice(xs, 1, num_bins), F.slice(xs, 2, num_bins), lambda a, b: b - a - 1
        ),
    )
