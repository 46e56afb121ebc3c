"""Near-duplicate embedding detection using an exact, pivot-partitioned range join (Das Sarma et al., 2014).

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance r. A vector's home cell is that
of its nearest pivot. By the triangle inequality it can only have a match in another cell if that cell's pivot is at
most 2r farther away than its own, so it is replicated only to those cells. Cells are then joined independently.

Pruning effectiveness depends on the data. Clustered vectors stay in their home cells. Uniformly distributed
high-dimensional vectors are near every cell boundary, so an exact join has to compare most pairs in a group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from fareline.functions.names import column
from fareline.llm.components import with_component, connected_components
from fareline.llm.steps import materialize, prepare_for_skew_join

MIN_PIVOTS, MAX_PIVOTS = 4, 1024
_ROUNDING_TOLERANCE = 1e-6
_VECTOR_SPACE_KEYS = ["group", "dimensions"]


def near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = 0.93,
    block_rows: int = 2048,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = "label",
) -> DataFrame:
    """Link vectors of the same group and dimension whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``; ``n_links``, the number of other vectors linked to it; ``component_id``,
    the minimum id in its connected component; and ``kept``, whether that id is its own. Without a ``group_column`` all
    vectors form one group. ``block_rows`` bounds per-task memory and does not affect the result.

    Rows with a null group, or a vector that is null, empty, zero or has a null or non-finite element, have no links.
    Rows with a null id have no links or component and are kept. Rows sharing an id are represented by their smallest
    valid vector. Identical vectors are compared once. Other columns are ignored, and empty input gives empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    df = df.select(
        column(id_column).cast("long").alias("vec_id"),
        (column(group_column) if group_column else lit(0)).alias("group"),
        column(vector_column).alias("vector"),
    )
    valid = df.filter(
        col("vec_id").isNotNull()
        & col("group").isNotNull()
        & _is_finite_nonzero_vector(col("vector"))
    )
    valid = (
        valid.groupBy("vec_id")
        .agg(F.min(struct("group", "vector")).alias("one"))
        .select("vec_id", "one.*")
    )
    points = valid.groupBy("group", "vector").agg(
        F.min("vec_id").alias("point"), count("*").alias("copies")
    )
    points = materialize(points.withColumn("dimensions", size("vector")), "points")

    assignments = materialize(
        _assign_cells(points, math.sqrt(2 - 2 * min_cosine), block_rows), "seats"
    )
    tiles = _build_tiles(assignments, block_rows).join(
        points.select("point", "vector", "copies"), "point"
    )
    links = tiles.groupBy(*_VECTOR_SPACE_KEYS, "cell", "left", "right").applyInArrow(
        lambda tile: _join_tile(min_cosine, tile), "point LONG, n_links LONG, root LONG"
    )
    links = materialize(links, "neighbours")

    components = connected_components(links.selectExpr("point AS a", "root AS b"))
    degrees = links.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    members = valid.join(points, ["group", "vector"]).select(
        "vec_id", "point", "copies"
    )
    members = members.join(
        prepare_for_skew_join(with_component(degrees, components, "point")),
        "point",
        "left",
    )
    component = coalesce("component", "point", "vec_id")
    return df.join(members, "vec_id", "left").select(
        "vec_id",
        (coalesce("n_links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
            "n_links"
        ),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero_vector(vector: Column) -> Column:
    return forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf)) & exists(
        vector, lambda x: x != 0
    )


def _hash_bucket(salt: str, n_buckets: Column) -> Column:
    return pmod(xxhash64("point", lit(salt)), n_buckets)


def _assign_cells(points: DataFrame, radius: float, block_rows: int) -> DataFrame:
    """Assign each point to its cells. Groups are processed in blocks, with the group's pivots replicated to each."""
    points = points.join(
        prepare_for_skew_join(
            points.groupBy(*_VECTOR_SPACE_KEYS).agg(count("*").alias("points"))
        ),
        _VECTOR_SPACE_KEYS,
    )
    n_blocks = ceil(col("points") / block_rows)
    target_pivot_count = least(greatest(n_blocks, lit(MIN_PIVOTS)), lit(MAX_PIVOTS))
    pivots = points.filter(_hash_bucket("pivot", col("points")) < target_pivot_count)
    pivots = pivots.select(
        *_VECTOR_SPACE_KEYS, explode(sequence(lit(0), n_blocks - 1)), "point", "vector"
    )
    pivots = pivots.toDF(
        "pivot_group", "pivot_dimensions", "pivot_block", "pivot", "pivot_vector"
    )
    points = points.select(
        *_VECTOR_SPACE_KEYS,
        _hash_bucket("block", n_blocks).alias("block"),
        "point",
        "vector",
    )
    schema = points.select(
        *_VECTOR_SPACE_KEYS,
        "point",
        lit(0).cast("long").alias("cell"),
        lit(True).alias("home"),
    ).schema
    cogrouped = points.groupBy(*_VECTOR_SPACE_KEYS, "block").cogroup(
        pivots.groupBy("pivot_group", "pivot_dimensions", "pivot_block")
    )
    return cogrouped.applyInArrow(
        lambda block, block_pivots: _assign_block_cells(radius, block, block_pivots),
        schema.toNullable(),
    )


def _unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix = (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))


def _assign_block_cells(radius: float, block: pa.Table, pivots: pa.Table) -> pa.Table:
    row_indices = np.arange(len(block))
    cells = np.zeros(len(block), np.int64)
    if len(block) and len(pivots):
        centres = _unit_vectors(pivots.sort_by("pivot")["pivot_vector"])
        distances = _distances(_unit_vectors(block["vector"]), centres)
        home = distances.argmin(axis=1, keepdims=True)
        min_distance = distances.min(axis=1, keepdims=True)
        in_range = distances - min_distance <= 2 * radius + _ROUNDING_TOLERANCE
        # Euclidean space allows a tighter bound: the hyperplane bisecting the two pivots must be within the radius.
        in_range &= (
            distances**2 - min_distance**2
            <= 2 * radius * _distances(centres, centres)[home[:, 0]]
            + _ROUNDING_TOLERANCE
        )
        # Replicate in only one direction between two cells, so each pair is compared once. Parity balances the load.
        other = np.arange(len(centres))
        replica_rows, replica_cells = np.nonzero(
            in_range & (other != home) & (((home + other) % 2 == 1) == (home < other))
        )
        row_indices = np.append(row_indices, replica_rows)
        cells = np.append(home, replica_cells)
    assignments = (
        block.select([*_VECTOR_SPACE_KEYS, "point"])
        .take(row_indices)
        .append_column("cell", pa.array(cells))
    )
    return assignments.append_column(
        "home", pa.array(np.arange(len(row_indices)) < len(block))
    )


def _build_tiles(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Split each cell into home blocks followed by replica blocks, and form all block pairs except replica-replica."""
    cell_keys = [*_VECTOR_SPACE_KEYS, "cell"]
    block_counts = assignments.groupBy(*cell_keys).agg(
        ceil(count_if("home") / block_rows).alias("home_blocks"),
        ceil(count_if(~col("home")) / block_rows).alias("guest_blocks"),
    )
    is_home = col("home")
    home_blocks = col("home_blocks")
    replica_blocks = col("guest_blocks")
    block = when(is_home, _hash_bucket("tile", home_blocks)).otherwise(
        home_blocks + _hash_bucket("tile", replica_blocks)
    )
    partner_blocks = sequence(
        lit(0), home_blocks + when(is_home, replica_blocks).otherwise(0) - 1
    )
    paired = assignments.join(
        prepare_for_skew_join(block_counts.filter(home_blocks > 0)), cell_keys
    )
    paired = paired.select(
        *cell_keys,
        "point",
        block.alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    return paired.withColumns(
        {"left": least("block", "partner"), "right": greatest("block", "partner")}
    )


def _join_tile(min_cosine: float, tile: pa.Table) -> pa.Table:
    """Return the link count and local component root of each linked point in a tile, without emitting the pairs."""
    points, copies, block = (
        tile[name].to_numpy() for name in ("point", "copies", "block")
    )
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("left", "right")
    )
    vectors = _unit_vectors(tile["vector"])
    linked = vectors[left] @ vectors[right].T >= min_cosine
    if tile["left"][0] == tile["right"][0]:
        linked = np.triu(linked, 1)

    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for row in np.flatnonzero(linked.any(axis=1)):
        point, neighbours = left[row], right[linked[row]]
        n_links[point] += copies[neighbours].sum()
        n_links[neighbours] += copies[point]
        if (roots[neighbours] != roots[point]).any():
            roots[np.isin(roots, roots[neighbours], kind="table")] = roots[point]
    min_ids = np.full(len(tile), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, roots, points)
    return pa.table(
        {"point": points, "n_links": n_links, "root": min_ids[roots]}
    ).filter(n_links > 0)
