"""Column expressions for text spans: arrays of structs with a ``start`` and an exclusive ``end`` in code points.

All expressions operate on a single row, so they need no shuffle, and none is quadratic in text length or span count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    call_function,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from fareline.functions.arrays import let

_UTF_32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan (e.g. running sum or maximum) of a non-empty array, doubling the stride each step."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    return let(
        values,
        lambda array: aggregate(
            sequence(lit(0), log2(size(array)).cast("int")), array, scan_step
        ),
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``start``, ``end`` and ``value``, or null if there are none.

    The pattern must not match the empty string.
    """

    def make_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def to_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
            lambda a, b: a + b,
        )
        return zip_with(values, ends, make_span)

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: when(size(values) > 0, to_spans(values)),
    )


def with_text_slicer(
    text: Column, build_expr: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``build_expr`` with a function that slices the text from a start to an end offset.

    Slicing uses a UTF-32 copy for constant-time indexing; ``substring`` would scan from the beginning each time.
    """

    def make_slicer(utf32: Column) -> Callable[[Column, Column], Column]:
        bom = lit(_UTF_32_BYTE_ORDER_MARK)
        return lambda start, end: decode(
            concat(bom, substr(utf32, 4 * start + 1, 4 * (end - start))), "UTF-32"
        )

    return let(
        encode(make_valid_utf8(text), "UTF-32"),
        lambda utf32: build_expr(make_slicer(utf32)),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans``, which must be sorted by start. Overlapping spans merge and use the first one's replacement."""

    def rewrite(
        slice_text: Callable[[Column, Column], Column], cursors: Column
    ) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            return when(
                span["start"] >= cursors[i],
                concat(slice_text(cursors[i], span["start"]), replacement(span)),
            )

        segments = transform(spans, render_segment)
        return concat(
            array_join(segments, ""), slice_text(element_at(cursors, -1), length(text))
        )

    running_max_end = prefix_scan(
        array_prepend(transform(spans, lambda span: span["end"]), 0), greatest
    )
    rewritten = with_text_slicer(
        text,
        lambda slice_text: let(
            running_max_end, lambda cursors: rewrite(slice_text, cursors)
        ),
    )
    return when(size(spans) > 0, rewritten).otherwise(text)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its ``kind``, such as ``[EMAIL]``. A null text stays null."""
    return replace_spans(
        text, spans, lambda span: concat(lit("["), upper(span["kind"]), lit("]"))
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
