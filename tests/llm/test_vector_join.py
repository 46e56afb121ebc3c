"""Tests for the embedding range join, using a brute-force pairwise comparison as the reference."""

import math

import numpy as np
import pyarrow as pa

from fareline.llm import queries, vector_join
from fareline.llm.vector_join import near_duplicate_vectors
from fareline.operators.frames import create_literal_df
from tests.llm.corpus import (
    find_connected_components,
    read_table_rows,
    add_extra_columns,
)
from tests.support import in_order, collect_rows

COLUMNS = "vec_id LONG, embedding ARRAY<DOUBLE>, label INT"


def cluster_by_brute_force(rows, min_cosine=0.93):
    ids, vectors, labels = (np.array(column) for column in zip(*rows, strict=True))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= min_cosine) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    component_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return in_order(
        (i, n, component_ids[i], component_ids[i] == i)
        for i, n in zip(ids.tolist(), adjacency.sum(1).tolist(), strict=True)
    )


def test_pairs_across_cells_and_tiles_are_found_exactly_once(spark):
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(500, 5)) * rng.uniform(0.1, 9, (500, 1))
    dense_cluster = random_vectors[0] + rng.normal(size=(150, 5)) * 0.02
    vectors = np.vstack(
        [random_vectors, dense_cluster, np.repeat(random_vectors[1:3], 60, axis=0)]
    ).tolist()
    rows = [
        (int(i), vector, int(i) % 2)
        for i, vector in zip(rng.permutation(len(vectors)), vectors, strict=True)
    ]
    embeddings_df = add_extra_columns(
        create_literal_df(spark, rows, COLUMNS), "point", "cell", "kept"
    )
    assert collect_rows(
        near_duplicate_vectors(embeddings_df, block_rows=30)
    ) == cluster_by_brute_force(rows)


def test_vectors_far_from_cell_boundaries_are_not_replicated():
    centroids = np.eye(6)
    vectors = (
        np.repeat(centroids, 20, axis=0)
        + np.random.default_rng(2).normal(size=(120, 6)) * 0.03
    )
    block = pa.table(
        {
            "group": [0] * 120,
            "dimensions": [6] * 120,
            "point": range(120),
            "vector": vectors.tolist(),
        }
    )
    assignments = vector_join._assign_block_cells(
        0.37, block, pa.table({"pivot": range(6), "pivot_vector": centroids.tolist()})
    )
    assert assignments["cell"].to_pylist() == [point // 20 for point in range(120)]


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 100)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, 1e299], 1),
        (3, [1e-320, 0.0], 1),
        (4, [1.0, -0.0], 1),
    ]
    unmatched_rows = [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0, 0.0], 1),
        (8, [1.0, 0.0], 2),
    ]
    result_df = near_duplicate_vectors(
        create_literal_df(
            spark, [*rows, *unmatched_rows, (None, [1.0, 0.0], 1)], COLUMNS
        )
    )
    assert collect_rows(result_df) == in_order(
        [(vec_id, 3, 1, vec_id == 1) for vec_id in (1, 1, 2, 3, 4)]
        + [(vec_id, 0, vec_id, True) for vec_id in (5, 6, 7, 8, None, *range(100, 114))]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(
        create_literal_df(spark, [], COLUMNS), group_column=None
    ).isEmpty()


def test_generated_embedding_clusters_match_brute_force(spark, generated_dir):
    expected = cluster_by_brute_force(
        [tuple(row.values()) for row in read_table_rows(generated_dir, "embeddings")]
    )
    assert (
        collect_rows(queries.near_duplicate_embeddings(spark, generated_dir))
        == expected
    )
