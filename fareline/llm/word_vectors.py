"""Word vectors learned by random indexing (Kanerva et al., 2000) and pooled into one vector per document.

Each word has a sparse index vector with a +1 and a -1 at positions determined by its hash. Its context vector is the
sum of its neighbours' index vectors across the corpus, so words that occur in similar contexts get similar vectors.
A word's shape (its length and character classes) also has both vectors, and is the only signal available for rare
words. Words are hashed into a fixed number of rows, so the embedding table does not grow with the corpus.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fareline.llm.arrays import (
    change_mask,
    list_parent_indices,
    run_offsets,
    splitmix64,
    segment_sums,
)
from fareline.llm.texts import (
    TextSegments,
    iter_batch_slices,
    split_words,
    text_or_empty,
    utf8_bytes,
)

DIMENSIONS = 32
WORD_ROWS = 1 << 15

# Two more classes are implicit: one for all other ASCII characters and one for the rest of Unicode.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
)
_N_CLASSES = len(_CHARACTER_CLASSES) + 2
_LENGTH_LIMITS = (1, 3, 7, 15)
_TOTAL_ROWS = WORD_ROWS + _N_CLASSES**3 * (len(_LENGTH_LIMITS) + 1)


def learn_word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Learn word and shape context vectors from the full corpus, returning an embedding table of about 4 MB.

    Each task computes integer partial sums, so the result does not depend on how the corpus is partitioned.
    """
    axis_columns = [f"axis_{axis}" for axis in range(DIMENSIONS)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((_TOTAL_ROWS, DIMENSIONS), np.int64)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch[0]):
                _add_contexts(
                    totals.reshape(-1),
                    split_words(batch[0][batch_slice].cast(pa.string())),
                )
        nonzero_rows = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *totals[nonzero_rows].T], ["row", *axis_columns]
        )

    df = docs.select(text_or_empty(text_column).alias("text"))
    df = df.mapInArrow(
        sum_contexts, ", ".join(f"{name} LONG" for name in ["row", *axis_columns])
    )
    row_indices, *totals = (
        values.to_numpy()
        for values in df.groupBy("row").sum(*axis_columns).toArrow().columns
    )
    vectors = np.zeros((_TOTAL_ROWS, DIMENSIONS), np.float32)
    vectors[row_indices] = np.column_stack(totals)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return one row per text: its mean-pooled word and shape context vectors, plus word distribution features.

    Mean pooling hides repetition, so four features are appended: the fraction of distinct words, the fraction that
    repeat the previous word, the norm the mean would have if all word vectors were orthogonal, and the log-scaled
    word count. A text with no words maps to all zeros.
    """
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    text_indices = list_parent_indices(words.offsets)
    entries = np.sort(text_indices << 32 | words.codes)
    entry_offsets = run_offsets(change_mask(entries))
    entries = entries[entry_offsets[:-1]]
    counts = np.diff(entry_offsets)
    offsets = np.searchsorted(entries >> 32, np.arange(len(texts) + 1))

    row_indices = _embedding_indices(words, words.hashes()).T[entries & 0xFFFFFFFF]
    weights = counts.astype(np.float32)
    totals = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
    for text_index in np.flatnonzero(lengths):
        span = slice(offsets[text_index], offsets[text_index + 1])
        totals[text_index] = weights[span] @ vectors.take(
            row_indices[span], axis=0
        ).reshape(-1, 2 * DIMENSIONS)

    repeat_counts = segment_sums(~change_mask(words.codes, text_indices), words.offsets)
    features = np.column_stack(
        [
            totals,
            np.diff(offsets),
            repeat_counts,
            np.sqrt(segment_sums(counts**2, offsets)),
        ]
    )
    return np.column_stack(
        [features / np.maximum(lengths, 1)[:, None], np.log1p(lengths)]
    ).astype(np.float32)


def _embedding_indices(words: TextSegments, hashes: np.ndarray) -> np.ndarray:
    """Return the embedding table row indices of each distinct word and of its shape."""
    classes = np.where(np.arange(256) < 128, _N_CLASSES - 2, _N_CLASSES - 1)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        classes[list(characters.encode())] = class_id
    data, offsets = utf8_bytes(words.distinct)
    data = np.append(data, np.uint8(0))
    first = offsets[:-1]
    last = offsets[1:] - 1
    shapes = np.searchsorted(_LENGTH_LIMITS, np.diff(offsets))
    for position in (first, (first + last) // 2, last):
        shapes = shapes * _N_CLASSES + classes[data[position]]
    return np.stack([hashes % WORD_ROWS, WORD_ROWS + shapes])


def _add_contexts(totals: np.ndarray, words: TextSegments) -> None:
    """Add the index vectors of the previous word and the next shape to each word's and shape's totals, in place."""
    hashes = words.hashes()
    row_indices = _embedding_indices(words, hashes)
    bigram_ends = np.flatnonzero(~change_mask(list_parent_indices(words.offsets)))
    left = words.codes[bigram_ends - 1].astype(np.intp)
    right = words.codes[bigram_ends].astype(np.intp)
    for centre, neighbour, seeds in (
        (right, left, hashes),
        (left, right, splitmix64(row_indices[1])),
    ):
        plus = (seeds >> 20) % DIMENSIONS
        minus = (plus + 1 + (seeds >> 40) % (DIMENSIONS - 1)) % DIMENSIONS
        plus = plus.astype(np.int8)[neighbour]
        minus = minus.astype(np.int8)[neighbour]
        for row_offsets in (row_indices * DIMENSIONS).take(centre, axis=1):
            np.add.at(totals, row_offsets + plus, 1)
            np.subtract.at(totals, row_offsets + minus, 1)
