"""Train the cell centroids of a vector index using spherical k-means over all vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from fareline.operators.frames import register_module_by_value
from fareline.operators.nearest import unit_vectors

register_module_by_value(__name__)

_KMEANS_ITERATIONS = 2
_MAX_SCORES_PER_BATCH = 1 << 20
# Unit vectors are summed as fixed-point integers at this scale, so the sums do not depend on row order.
_FIXED_POINT_SCALE = 1 << 20


def train_centroids(
    vectors_df: DataFrame, vector_count: int, cell_count: int, dimensions: int
) -> np.ndarray:
    """Train at most ``cell_count`` unit-length centroids. The result does not depend on input partitioning."""
    centroids = _sample_initial_centroids(
        vectors_df, vector_count, cell_count, dimensions
    )
    if not len(centroids):
        return np.eye(1, dimensions)
    for _ in range(_KMEANS_ITERATIONS):
        sums = _sum_vectors_by_cell(vectors_df, centroids)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def assign_nearest_cells(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each unit vector."""
    chunks = np.array_split(
        vectors, len(vectors) * len(centroids) // _MAX_SCORES_PER_BATCH + 1
    )
    return np.concatenate(
        [(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]
    ).astype(np.int32)


def _sample_initial_centroids(
    vectors_df: DataFrame, vector_count: int, sample_size: int, dimensions: int
) -> np.ndarray:
    """Sample distinct initial centroids deterministically by hashing ``vec_id``."""
    sample_key = xxhash64("vec_id") / 2.0**64 + 0.5
    # Only the lowest keys can be selected. Without this filter every task would emit up to sample_size vectors.
    candidates_df = vectors_df.filter(sample_key * vector_count < 2 * sample_size)
    sample = candidates_df.orderBy(sample_key, "vec_id").limit(sample_size).toArrow()
    return np.unique(unit_vectors(sample, dimensions)[1], axis=0)


def _sum_vectors_by_cell(vectors_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Sum the unit vectors nearest to each centroid, pre-aggregating within each partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            vectors = unit_vectors(batch, centroids.shape[1])[1]
            np.add.at(
                sums,
                assign_nearest_cells(vectors, centroids),
                np.rint(vectors * _FIXED_POINT_SCALE).astype(np.int64),
            )
        yield pa.record_batch({"place": np.arange(sums.size), "parts": sums.ravel()})

    partial_sums_df = vectors_df.select("embedding").mapInArrow(
        sum_partition, "place BIGINT, parts BIGINT"
    )
    totals = (
        partial_sums_df.groupBy("place")
        .agg(F.sum("parts").alias("parts"))
        .toArrow()
        .sort_by("place")
    )
    return totals["parts"].to_numpy().reshape(centroids.shape) / _FIXED_POINT_SCALE
