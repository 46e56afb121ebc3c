"""Helpers for processing text in batches of a few megabytes, as flat arrays of characters, words or shingles."""

from __future__ import annotations

import typing
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from fareline.functions.names import column
from fareline.llm.arrays import (
    change_mask,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)

BATCH_BYTES = 2 << 20
SHINGLE_WORDS = 5
_SHINGLE_BASE = 0x2545F4914F6CDD1D


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 bytes as the replacement character."""
    return coalesce(make_valid_utf8(column(name)), lit(""))


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of at most ``BATCH_BYTES`` plus one text, to bound a task's working memory."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return (
        slice(start, end)
        for start, end in pairwise(
            run_offsets(change_mask(starts // BATCH_BYTES)).tolist()
        )
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF for non-null texts. ``func`` receives a small batch and returns one value per text."""

    def run(batches: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_batch_slices(texts):
                yield func(texts[row_slice].cast(pa.string()))

    return arrow_udf(run, return_type)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and each text's offset into it."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the code points of all texts, and each text's offset into it."""
    data, _ = utf8_bytes(texts)
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.int32)
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


class TextSegments(typing.NamedTuple):
    """Dictionary-encoded text segments. Work that depends only on a segment's value is done once, on ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct segment."""
        segment_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, segment_bytes), np.uint64, len(segment_bytes)
        ).view(np.int64)


def split_before(texts: pa.Array, split_mask: np.ndarray) -> TextSegments:
    """Split texts before each code point where ``split_mask`` is true. No character is lost and no segment is empty."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-1][(data & 0xC0) != 0x80] = split_mask
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    segments = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )
    encoded = segments.dictionary_encode()
    return TextSegments(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(bounds, offsets)
    )


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts into non-empty words on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return TextSegments(
        encoded.dictionary,
        encoded.indices.to_numpy()[non_empty],
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def shingles(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ASCII-lowercased shingle of ``width`` words, in text order, and per-text offsets.

    A text with fewer than ``width`` words is a single shingle, and a text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that shingles never cross into the next one.
    starts = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(starts[-1] + width - 1, np.int64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes()[words.codes]
    rolling_hashes = padded[: starts[-1]].copy()
    for shift in range(1, width):
        rolling_hashes *= _SHINGLE_BASE
        rolling_hashes += padded[shift : starts[-1] + shift]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return splitmix64(
        rolling_hashes[concat_ranges(starts[:-1], counts)]
    ), lengths_to_offsets(counts)
