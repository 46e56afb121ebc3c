"""Tests for exact nearest-neighbour search against a brute-force reference implementation."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from fareline.operators.frames import create_literal_df
from fareline.operators.nearest import (
    MATRIX_BYTES,
    _search_top_k,
    find_nearest_neighbours,
    pack_vectors,
)
from tests.support import assert_same_rows, get_physical_plan

DIMENSIONS = 8
INVALID_VECTORS = [
    None,
    [1.0],
    [0.0] * DIMENSIONS,
    *([invalid] + [1.0] * (DIMENSIONS - 1) for invalid in (None, math.nan, math.inf)),
]


def make_vectors_df(spark, id_column, vectors):
    return create_literal_df(
        spark,
        enumerate([*vectors, *INVALID_VECTORS]),
        f"{id_column} BIGINT, embedding ARRAY<FLOAT>",
    )


def compute_expected_top_k(questions, corpus, k):
    for question_id, question in enumerate(questions):
        similarities = [
            math.fsum(np.multiply(question, vector))
            / math.hypot(*question)
            / math.hypot(*vector)
            for vector in corpus
        ]
        ranked = sorted(enumerate(similarities), key=lambda pair: (-pair[1], pair[0]))
        yield from (
            (question_id, rank, *pair) for rank, pair in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    "matrix_bytes", [MATRIX_BYTES, 8 * DIMENSIONS * 9], ids=["broadcast", "in blocks"]
)
def test_top_k_is_exact_and_breaks_ties_by_smallest_id(spark, matrix_bytes):
    vectors = (
        np.random.default_rng(0)
        .normal(size=(52, DIMENSIONS))
        .astype(np.float32)
        .tolist()
    )
    questions = vectors[:12]
    corpus = vectors[11:] + [vectors[11]] * 20
    questions_df = make_vectors_df(spark, "question_id", questions)
    corpus_df = make_vectors_df(spark, "vec_id", corpus).repartition(4)
    neighbours_df = find_nearest_neighbours(
        questions_df, corpus_df, 3, DIMENSIONS, matrix_bytes=matrix_bytes
    )
    assert_same_rows(
        neighbours_df.collect(), compute_expected_top_k(questions, corpus, 3)
    )
    assert "Join" not in get_physical_plan(neighbours_df)


@pytest.mark.parametrize("distinct", [2000, 2], ids=["varied", "tied"])
def test_peak_memory_does_not_grow_with_batch_size_for_high_dimensional_vectors(
    distinct,
):
    vectors = np.random.default_rng(1).normal(size=(distinct, 1024)).astype(np.float32)
    questions = pa.table(
        {"question_id": [0, 1], "embedding": pack_vectors(vectors[:2])}
    )

    def measure_peak_bytes(num_rows):
        ids = np.arange(num_rows)[::-1]
        batch = pa.record_batch(
            {"vec_id": ids, "embedding": pack_vectors(vectors[ids % distinct])}
        )
        tracemalloc.start()
        try:
            assert _search_top_k(questions, [batch], 2, 1024)["vec_id"].to_pylist() == [
                0,
                distinct,
                1,
                distinct + 1,
            ]
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 1.25 * measure_peak_bytes(2500) > measure_peak_bytes(10_000)


def test_returns_fewer_than_k_matches_for_small_corpus(spark):
    vectors = [[1.0] * DIMENSIONS]
    neighbours_df = find_nearest_neighbours(
        make_vectors_df(spark, "question_id", vectors),
        make_vectors_df(spark, "vec_id", vectors),
        5,
        DIMENSIONS,
    )
    assert_same_rows(neighbours_df.collect(), [(0, 1, 0, 1.0)])
