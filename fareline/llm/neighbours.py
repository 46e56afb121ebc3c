"""Look up each row's successor in id order (a global ``lead``) without moving the table to a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    from_json,
    get,
    inline,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from fareline.llm.steps import shuffle_partitions
from fareline.operators.frames import MIB, input_bytes

MAX_RANGES = 1 << 16
_RANGE_BYTES = 64 * MIB
_SAMPLED_IDS_PER_RANGE = 16


def with_next_row(
    df: DataFrame, prepare: Callable[[DataFrame], DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Add ``next_<column>`` to ``df`` (``doc_id``, ``text``), taken from the next row in descending id order.

    The last row wraps around to the first. Ties on id are broken by text, and null ids sort last.
    ``prepare`` adds columns row by row; it runs after the only shuffle, so those columns are not shuffled.

    Rows are range-partitioned by id, with boundaries from a bounded sample as in Spark's own sort. Each boundary
    row is also replicated to the range above it, and the first row overall to the lowest range. These copies are
    flagged as ``lent`` and dropped from the result.
    """
    num_ranges = min(
        MAX_RANGES, max(shuffle_partitions(df), _known_input_bytes(df) // _RANGE_BYTES)
    )
    ids_df = df.select("doc_id").dropna()
    sample = sorted(
        ids_df.orderBy(xxhash64("doc_id"))
        .limit(num_ranges * _SAMPLED_IDS_PER_RANGE)
        .toArrow()[0]
        .to_pylist()
    )
    boundaries = sorted(
        {sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)}
        if sample
        else ()
    )
    max_id = ids_df.agg(F.max("doc_id")).first()[0]

    doc_id = col("doc_id")
    boundary_ids = from_json(lit(str(boundaries)), "ARRAY<LONG>")
    df = df.withColumn("home", _count_below(boundary_ids, len(boundaries), doc_id))
    assignments = array(
        _range_assignment(col("home"), lent=False, wraps=False),
        when(
            doc_id == get(boundary_ids, col("home")),
            _range_assignment(col("home") + 1, lent=True, wraps=False),
        ),
        when(
            doc_id.eqNullSafe(max_id), _range_assignment(lit(0), lent=True, wraps=True)
        ),
    )
    partitioned_df = df.select(
        "doc_id", "text", inline(array_compact(assignments))
    ).repartitionById(len(boundaries) + 1, "range")
    window = Window.partitionBy("range").orderBy(
        "wraps", doc_id.desc_nulls_last(), "text"
    )
    paired_df = prepare(partitioned_df).withColumns(
        {f"next_{name}": lead(name).over(window) for name in columns}
    )
    return paired_df.filter(~col("lent")).drop("range", "lent", "wraps")


def _known_input_bytes(df: DataFrame) -> int:
    return input_bytes(df) if df.inputFiles() else 0


def _range_assignment(range_index: Column, lent: bool, wraps: bool) -> Column:
    return struct(
        range_index.alias("range"), lit(lent).alias("lent"), lit(wraps).alias("wraps")
    )


def _count_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of ``sorted_array`` less than ``value`` by binary search. Return 0 for a null value."""
    strides = lit([1 << power for power in range(length.bit_length(), -1, -1)])
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(sorted_array, acc + stride - 1) < value, acc + stride
        ).otherwise(acc),
    )
