"""Nearest-neighbour search by cosine similarity.

Each task scores its partition of the vector store with matrix products and emits only its top ``k`` per question,
so pairs are never materialized as rows and the store is normally not shuffled. A vector is valid if it has the
expected dimensions and finite values that are not all zero; invalid vectors are dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from fareline.operators.frames import MIB, register_module_by_value

register_module_by_value(__name__)

MATRIX_BYTES = 64 * MIB

_MATCH_SCHEMA = "question_id BIGINT, vec_id BIGINT, score DOUBLE"
_MAX_BATCH_VALUES = 1 << 22
_MAX_BATCH_VECTOR_VALUES = 1 << 20
_ROUNDING_TOLERANCE = 1e-9


def find_nearest_neighbours(
    questions: DataFrame,
    store: DataFrame,
    k: int,
    dimensions: int,
    matrix_bytes: int = MATRIX_BYTES,
) -> DataFrame:
    """Find the ``k`` nearest (vec_id, embedding) for each (question_id, embedding), with ``match_rank`` and ``score``.

    The search is exact, and ties go to the smaller id. Questions are broadcast if they fit in ``matrix_bytes``;
    otherwise both sides are split into partitions of that size and cogrouped, which requires a shuffle.
    """
    questions = filter_by_dimensions(questions, "question_id", dimensions)
    store = filter_by_dimensions(store, "vec_id", dimensions)
    partition_rows = max(matrix_bytes // (8 * dimensions), 1)
    first_questions = questions.limit(partition_rows + 1).toArrow()
    if len(first_questions) <= partition_rows:
        return search_by_broadcast(first_questions, store, k, dimensions)
    partition_counts = {
        "question_id": math.ceil(questions.count() / partition_rows),
        "vec_id": store.count() // partition_rows + 1,
    }
    return search_in_tiles(
        group_by_tile(questions, partition_counts),
        group_by_tile(store, partition_counts),
        k,
        dimensions,
    )


def filter_by_dimensions(df: DataFrame, id_column: str, dimensions: int) -> DataFrame:
    """Select the id and ``embedding`` of rows whose embedding has the given dimensions."""
    return df.select(id_column, "embedding").filter(size("embedding") == dimensions)


def search_by_broadcast(
    question_table: pa.Table, store: DataFrame, k: int, dimensions: int
) -> DataFrame:
    """Broadcast the questions and search the store without shuffling it. The caller must check their size.

    Questions that list ``cells`` are compared only with the vectors whose ``cell`` is among them.
    """
    broadcast_questions = store.sparkSession.sparkContext.broadcast(question_table)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _search_top_k(
            broadcast_questions.value, batches, k, dimensions
        ).to_batches()

    return _rank_top_k(store.mapInArrow(search, _MATCH_SCHEMA), k)


def search_in_tiles(
    questions: GroupedData, store: GroupedData, k: int, dimensions: int
) -> DataFrame:
    """Like :func:`search_by_broadcast` for any number of questions, with both sides grouped by :func:`group_by_tile`."""

    def search(question_table: pa.Table, store_table: pa.Table) -> pa.Table:
        return _search_top_k(question_table, store_table.to_batches(), k, dimensions)

    return _rank_top_k(questions.cogroup(store).applyInArrow(search, _MATCH_SCHEMA), k)


def group_by_tile(
    df: DataFrame, partition_counts: Mapping[str, int | Column], *keys: str
) -> GroupedData:
    """Group one side by ``keys``, its hash partition and each partition of the other side. Sides are keyed by id column."""
    for id_column, count in partition_counts.items():
        hash_partition = pmod(F.hash(id_column), lit(count))
        all_partitions = explode(sequence(lit(0), lit(count - 1)))
        df = df.withColumn(
            f"{id_column}_part",
            hash_partition if id_column in df.columns else all_partitions,
        )
    return df.groupBy(*keys, *(f"{id_column}_part" for id_column in partition_counts))


def unit_vectors(
    batch: pa.Table | pa.RecordBatch, dimensions: int
) -> tuple[pa.Table | pa.RecordBatch, np.ndarray]:
    """Return the valid rows and their L2-normalized vectors. Every ``embedding`` must have the given dimensions."""
    vectors = as_matrix(batch["embedding"], dimensions).astype(np.float64)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    is_valid = np.isfinite(norms) & (norms > 0)
    if not is_valid.all():
        batch = batch.filter(pa.array(is_valid))
        vectors = vectors[is_valid]
        norms = norms[is_valid]
    vectors /= norms[:, None]
    return batch, vectors


def pack_vectors(vectors: np.ndarray) -> pa.Array:
    """Pack each matrix row into one binary value, which Spark copies in bulk rather than element by element."""
    row_type = pa.binary(vectors.shape[1] * vectors.itemsize)
    data = pa.py_buffer(vectors.tobytes())
    return pa.Array.from_buffers(row_type, len(vectors), [None, data]).cast(pa.binary())


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert embeddings of the given dimensions (arrays or :func:`pack_vectors` output) to matrix rows, preserving precision."""
    if not len(embeddings):
        return np.empty((0, dimensions))
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    if pa.types.is_nested(embeddings.type):
        values = embeddings.flatten().to_numpy(zero_copy_only=False)
        return values.astype(
            np.promote_types(values.dtype, np.float32), copy=False
        ).reshape(-1, dimensions)
    embeddings = embeddings.cast(pa.large_binary())
    _, offsets, data = embeddings.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [embeddings.offset, embeddings.offset + len(embeddings)]
    ].tolist()
    return np.frombuffer(
        data[start:end], f"f{(end - start) // len(embeddings) // dimensions}"
    ).reshape(-1, dimensions)


def memory_bounded_slices(
    n_rows: int, values_per_row: int, max_values: int = _MAX_BATCH_VALUES
) -> list[slice]:
    """Split ``n_rows`` rows into slices of at most ``max_values`` values, with at least one row per slice."""
    step = max(max_values // max(values_per_row, 1), 1)
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` (question_id, vec_id, score) rows per question, with their ``match_rank``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    rank = row_number().over(
        Window.partitionBy("question_id").orderBy(desc("score"), "vec_id")
    )
    return scored.select(
        "question_id", rank.alias("match_rank"), "vec_id", "score"
    ).filter(col("match_rank") <= k)


def _search_top_k(
    question_table: pa.Table, batches: Iterable[pa.RecordBatch], k: int, dimensions: int
) -> pa.Table:
    question_table, questions = unit_vectors(question_table, dimensions)
    top_k = _TopKMatches(questions, k)
    questions_by_cell = (
        _group_questions_by_cell(question_table["cells"].combine_chunks())
        if "cells" in question_table.column_names
        else None
    )
    for batch in _split_batches(batches, dimensions):
        batch, vectors = unit_vectors(batch, dimensions)
        ids = batch["vec_id"].to_numpy()
        if questions_by_cell is None:
            top_k.offer(np.arange(len(questions)), ids, vectors)
            continue
        for cell, indices in _group_indices_by_value(batch["cell"].to_numpy()):
            if cell in questions_by_cell:
                top_k.offer(questions_by_cell[cell], ids[indices], vectors[indices])

    filled = np.isfinite(top_k.scores)
    question_ids = np.repeat(
        question_table["question_id"].to_numpy(), filled.sum(axis=1)
    ).astype(np.int64)
    return pa.table(
        {
            "question_id": question_ids,
            "vec_id": top_k.ids[filled],
            "score": top_k.scores[filled],
        }
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to bound memory: Spark sizes them by row count, not vector size, and scoring makes several copies."""
    for batch in batches:
        for chunk in memory_bounded_slices(
            len(batch), dimensions, _MAX_BATCH_VECTOR_VALUES
        ):
            yield batch[chunk]


def _group_questions_by_cell(cells: pa.ListArray) -> dict[int, np.ndarray]:
    """Map each cell to the indices of the questions that probe it."""
    question_indices = cells.value_parent_indices().to_numpy()
    return {
        cell: question_indices[positions]
        for cell, positions in _group_indices_by_value(cells.flatten().to_numpy())
    }


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts)[1:], strict=True)


class _TopKMatches:
    """Tracks the running top ``k`` matches for each question, in descending score order."""

    def __init__(self, questions: np.ndarray, k: int) -> None:
        self.questions, self.k = questions, k
        self.scores = np.full((len(questions), k), -np.inf)
        self.ids = np.zeros((len(questions), k), np.int64)

    def offer(
        self, question_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score vectors against the questions at ``question_indices`` and update their top ``k``."""
        for chunk in memory_bounded_slices(len(question_indices), len(ids)):
            self._offer(question_indices[chunk], ids, vectors)

    def _offer(
        self, question_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        # Rounding in a matrix product varies by position, which would break ties nondeterministically.
        # Use it only to select candidates, then rescore them row by row so that scores are reproducible.
        questions = self.questions[question_indices]
        approx_scores = questions @ vectors.T
        thresholds = self.scores[question_indices, -1]
        improvable = np.flatnonzero(
            approx_scores.max(axis=1, initial=-np.inf)
            > thresholds - _ROUNDING_TOLERANCE
        )
        if not len(improvable):
            return
        question_indices, questions, approx_scores, thresholds = (
            values[improvable]
            for values in (question_indices, questions, approx_scores, thresholds)
        )
        if len(ids) > self.k:
            unfilled = np.flatnonzero(np.isinf(thresholds))
            thresholds[unfilled] = np.partition(
                approx_scores[unfilled], -self.k, axis=1
            )[:, -self.k]
        question_rows, vector_rows = np.nonzero(
            approx_scores >= thresholds[:, None] - _ROUNDING_TOLERANCE
        )
        exact_scores = [
            (questions[question_rows[chunk]] * vectors[vector_rows[chunk]])
            .sum(axis=1)
            .clip(-1, 1)
            for chunk in memory_bounded_slices(
                len(question_rows), vectors.shape[1], _MAX_BATCH_VECTOR_VALUES
            )
        ]

        positions = np.arange(len(question_indices))
        all_question_rows = np.concatenate(
            [np.repeat(positions, self.k), question_rows]
        )
        scores = np.concatenate([self.scores[question_indices].ravel(), *exact_scores])
        candidate_ids = np.concatenate(
            [self.ids[question_indices].ravel(), ids[vector_rows]]
        )
        order = np.lexsort((candidate_ids, -scores, all_question_rows))
        top_indices = order[
            np.searchsorted(all_question_rows[order], positions)[:, None]
            + np.arange(self.k)
        ]
        self.scores[question_indices], self.ids[question_indices] = (
            scores[top_indices],
            candidate_ids[top_indices],
        )
