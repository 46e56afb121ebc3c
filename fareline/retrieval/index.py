"""An inverted file (IVF) index: vectors are grouped by nearest centroid, and each question probes only nearby cells.

Vectors are packed losslessly, so a single pass over the probed cells gives exact scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, size
from pyspark.sql.pandas.types import from_arrow_schema

from fareline.operators.frames import (
    register_module_by_value,
    repartition_for_parallelism,
)
from fareline.operators.joins import join_lookup
from fareline.operators.nearest import (
    MATRIX_BYTES,
    as_matrix,
    group_by_tile,
    filter_by_dimensions,
    pack_vectors,
    search_by_broadcast,
    search_in_tiles,
    memory_bounded_slices,
    unit_vectors,
)
from fareline.retrieval.centres import assign_nearest_cells, train_centroids
from fareline.storage import materialize
from fareline.warehouse import Table, Warehouse

register_module_by_value(__name__)

_PROBE_SCHEMA = pa.schema(
    {
        "question_id": pa.int64(),
        "embedding": pa.binary(),
        "block": pa.int64(),
        "cells": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index persisted in two warehouse tables, so it can be built once and searched many times."""

    warehouse: Warehouse
    name: str
    dimensions: int

    @property
    def cells(self) -> Table:
        """The table with the centroid (``centre``) and ``size`` of each non-empty ``cell``."""
        return self.warehouse.table(f"{self.name}_cells")

    @property
    def members(self) -> Table:
        """The table of packed vectors, sorted by cell so that Parquet scans can skip unprobed cells."""
        return self.warehouse.table(f"{self.name}_members", sort_by=["cell"])

    def build(self, vectors_df: DataFrame) -> VectorIndex:
        """Create or replace the index from all valid (vec_id, embedding) rows, with 4 * sqrt(N) cells for N vectors."""
        dimensions = self.dimensions
        vector_count = vectors_df.count()
        vectors_df = repartition_for_parallelism(
            filter_by_dimensions(vectors_df, "vec_id", dimensions), "vec_id"
        )
        centroids = train_centroids(
            vectors_df, vector_count, math.ceil(4 * math.sqrt(vector_count)), dimensions
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch, vectors = unit_vectors(batch, dimensions)
                ids = batch["vec_id"].cast(pa.int64())
                embeddings = pack_vectors(as_matrix(batch["embedding"], dimensions))
                yield pa.record_batch(
                    {
                        "vec_id": ids,
                        "cell": assign_nearest_cells(vectors, centroids),
                        "embedding": embeddings,
                    }
                )

        assigned_df = vectors_df.mapInArrow(
            assign_cells, "vec_id BIGINT, cell INT, embedding BINARY"
        )
        members_df = self.members.replace(assigned_df.hint("rebalance", "cell")).read()
        sizes_df = members_df.groupBy("cell").agg(count("*").alias("size"))
        cells = pa.table(
            {
                "cell": np.arange(len(centroids), dtype=np.int32),
                "centre": pack_vectors(centroids),
            }
        )
        self.cells.replace(
            self.warehouse.spark.createDataFrame(cells)
            .join(sizes_df, "cell")
            .coalesce(1)
        )
        return self

    def search(
        self,
        questions_df: DataFrame,
        k: int,
        cell_share: float | None = None,
        matrix_bytes: int = MATRIX_BYTES,
    ) -> DataFrame:
        """Approximate :func:`find_nearest_neighbours` by probing each question's nearest ``cell_share`` of the cells.

        The default fraction shrinks as the index grows, and gives a recall of about 85% or more even on unclustered
        vectors. Clustered embeddings need a much smaller fraction. Questions are broadcast if they fit in
        ``matrix_bytes`` along with their probe lists; otherwise they are joined to the vectors by cell.
        """
        cell_table = self.cells.read().toArrow().sort_by("cell")
        centroids = as_matrix(cell_table["centre"], self.dimensions)
        cells = _Cells(
            cell_table["cell"].to_numpy(), centroids, cell_table["size"].to_numpy()
        )
        cell_share = cell_share or 2 * max(len(cell_table), 1) ** -0.3
        # No cell is empty, so probing k cells yields at least k vectors.
        n_probes = max(math.ceil(cell_share * len(cell_table)), k)

        questions_df = filter_by_dimensions(
            questions_df, "question_id", self.dimensions
        )
        max_broadcast_rows = max(matrix_bytes // (8 * (self.dimensions + n_probes)), 1)
        collected_questions = questions_df.limit(max_broadcast_rows + 1).toArrow()
        if len(collected_questions) > max_broadcast_rows:
            return self._join_by_cell(questions_df, cells, n_probes, k, matrix_bytes)

        single_block = np.zeros(len(cell_table), np.int64)
        probes = pa.Table.from_batches(
            cells.visits(n_probes, single_block, collected_questions.to_batches()),
            _PROBE_SCHEMA,
        )
        members_df = self.members.read()
        probed_cells = pc.list_flatten(probes["cells"]).unique().to_pylist()
        if len(probed_cells) < len(cell_table):
            members_df = members_df.where(
                f"cell IN ({', '.join(map(str, probed_cells)) or 'NULL'})"
            )
        return search_by_broadcast(probes, members_df, k, self.dimensions)

    def _join_by_cell(
        self,
        questions_df: DataFrame,
        cells: _Cells,
        n_probes: int,
        k: int,
        matrix_bytes: int,
    ) -> DataFrame:
        """Group cells into blocks and route each question only to the blocks that contain its probed cells.

        Unprobed blocks are not shuffled. Blocks with too many vectors or questions are split into tiles.
        """
        spark = self.warehouse.spark
        block_rows = max(matrix_bytes // (8 * self.dimensions), 1)
        block_ids = (cells.sizes.cumsum() - cells.sizes) // block_rows
        route = partial(cells.visits, n_probes, block_ids)
        probes_df = materialize(
            repartition_for_parallelism(questions_df, "question_id").mapInArrow(
                route, from_arrow_schema(_PROBE_SCHEMA)
            ),
            "visits",
        )

        layout_df = spark.createDataFrame(
            pa.table({"cell": cells.numbers, "block": block_ids, "size": cells.sizes})
        )
        vector_parts = greatest(F.round(F.sum("size") / block_rows), lit(1))
        question_parts = ceil(
            F.sum(8 * (self.dimensions + size("cells"))) / matrix_bytes
        )
        vector_parts_df = layout_df.groupBy("block").agg(
            vector_parts.cast("int").alias("vector_parts")
        )
        question_parts_df = probes_df.groupBy("block").agg(
            question_parts.cast("int").alias("question_parts")
        )
        tiling_df = materialize(
            vector_parts_df.join(question_parts_df, "block"), "loads"
        )

        part_counts = {
            "question_id": col("question_parts"),
            "vec_id": col("vector_parts"),
        }
        vectors_df = join_lookup(
            self.members.read(), layout_df.drop("size"), "cell", "inner"
        )
        # Re-alias the tiling columns on each side, as Spark cannot cogroup two DataFrames that share a column reference.
        sides = (
            join_lookup(df, tiling_df.toDF(*tiling_df.columns), "block", "inner")
            for df in (probes_df, vectors_df)
        )
        return search_in_tiles(
            *(group_by_tile(df, part_counts, "block") for df in sides),
            k,
            self.dimensions,
        )


@dataclass(frozen=True)
class _Cells:
    """The IDs, unit-length centroids and sizes of an index's cells."""

    numbers: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    def visits(
        self, n_probes: int, block_ids: np.ndarray, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``n_probes`` nearest cells for each valid question, with one row per question and block."""
        dimensions = self.centres.shape[1]
        for batch in batches:
            for row_slice in memory_bounded_slices(
                len(batch),
                len(self.numbers)
                + dimensions * min(n_probes, block_ids.max(initial=0) + 1),
            ):
                questions, vectors = unit_vectors(batch[row_slice], dimensions)
                nearest_cells = np.sort(
                    np.argsort(-(vectors @ self.centres.T), axis=1)[:, :n_probes],
                    axis=1,
                )
                is_block_start = (
                    np.diff(block_ids[nearest_cells], axis=1, prepend=-1) != 0
                )
                questions = questions.take(np.nonzero(is_block_start)[0])
                offsets = np.append(np.flatnonzero(is_block_start), nearest_cells.size)
                columns = [
                    questions["question_id"].cast(pa.int64()),
                    pack_vectors(as_matrix(questions["embedding"], dimensions)),
                    block_ids[nearest_cells[is_block_start]],
                    pa.ListArray.from_arrays(
                        offsets, self.numbers[nearest_cells].ravel()
                    ),
                ]
                yield pa.record_batch(columns, _PROBE_SCHEMA)
