"""Find hashes shared between documents, where each document has hundreds of hashes and nearly all are unique.

A posting records that a document contains a 64-bit key, with an integer ``detail`` payload. Postings are packed for
the shuffle into one row per text batch and shard, and only those with a shared key are expanded back into rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, struct

from fareline.llm.arrays import (
    change_mask,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_offsets,
    splitmix64,
    segment_sums,
)
from fareline.llm.steps import apply_per_shard, materialize, shard_count
from fareline.llm.texts import iter_batch_slices, utf8_bytes

Extractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]
"""Maps texts to three arrays with one element per posting: the text index, the key and the detail."""

Reader = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]
"""Maps a task's record batches to matrices of bounded size, whose three rows are the document ids, keys and details."""

MAX_HOT_KEYS = 1 << 18
_POSTING_BYTES = 24
_SAMPLING_FACTOR = 64
_HOT_KEY_SHARD_FRACTION = 1 / 64
_SHARED_POSTINGS_SCHEMA = (
    "doc_id LONG, key LONG, detail LONG, n_docs LONG, first_doc LONG, first_detail LONG"
)


def shared_postings(
    texts: DataFrame, extract: Extractor, expected: int, folder: str | None = None
) -> DataFrame:
    """Return the postings of ``texts`` (``doc_id``, ``text``; no nulls) whose key occurs in at least two documents.

    Each distinct ``doc_id``, ``key`` and ``detail`` is returned with the key's document frequency as ``n_docs`` and
    its minimum posting as ``first_doc`` and ``first_detail``. ``expected`` is the estimated total number of postings.

    To avoid skew, hot keys are salted by document id across all shards and their partial counts are summed
    afterwards. They are detected from a sample, which affects partitioning but never the result.
    """
    return shared_postings_of_rows(
        texts, partial(_extract_postings, extract), expected, folder
    )


def shared_postings_of_rows(
    df: DataFrame, read: Reader, expected: int, folder: str | None = None
) -> DataFrame:
    """Like :func:`shared_postings`, but for any DataFrame from which ``read`` extracts postings."""
    shards = shard_count(df, expected)
    hot = _find_hot_keys(df, read, _HOT_KEY_SHARD_FRACTION * expected / shards)
    packed_df = df.mapInArrow(
        partial(_pack_postings_by_shard, read, shards, hot),
        "shard INT, postings BINARY",
    )
    shared_df = apply_per_shard(
        packed_df,
        partial(_filter_shared_postings, hot),
        f"{_SHARED_POSTINGS_SCHEMA}, hot BOOLEAN",
    )
    shared_df = materialize(shared_df, "postings", folder)

    first_posting = struct("first_doc", "first_detail")
    is_first_in_shard = (col("doc_id") == col("first_doc")) & (
        col("detail") == col("first_detail")
    )
    hot_key_totals = (
        shared_df.filter(col("hot") & is_first_in_shard)
        .groupBy("key")
        .agg(
            F.sum("n_docs").alias("all_docs"),
            F.min(first_posting).alias("first_of_all"),
        )
    )
    # Safe to broadcast: the totals have at most MAX_HOT_KEYS rows.
    return (
        shared_df.join(broadcast(hot_key_totals), "key", "left")
        .withColumns(
            {
                "n_docs": coalesce("all_docs", "n_docs"),
                "first": coalesce("first_of_all", first_posting),
            }
        )
        .select("doc_id", "key", "detail", "n_docs", "first.*")
    )


def _extract_postings(
    extract: Extractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield one matrix per batch slice, whose three rows are the document ids, keys and details."""
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"]):
            text_indices, keys, details = extract(
                batch["text"][row_slice].cast(pa.string())
            )
            yield np.stack(
                [batch["doc_id"][row_slice].to_numpy()[text_indices], keys, details]
            )


def _find_hot_keys(df: DataFrame, read: Reader, min_postings: float) -> pa.Array:
    """Return keys estimated to have at least ``min_postings``. Each is guaranteed to occur in two or more documents."""

    def extract_doc_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, keys, _ in read(batches):
            yield pa.record_batch({"doc_id": doc_ids, "key": keys})

    sample = df.sample(1 / _SAMPLING_FACTOR, seed=0).mapInArrow(
        extract_doc_keys, "doc_id LONG, key LONG"
    )
    counts = sample.groupBy("key").agg(
        count("*").alias("seen"), (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    hot = counts.filter(
        col("shared") & (col("seen") >= min_postings / _SAMPLING_FACTOR)
    )
    return (
        hot.orderBy(desc("seen")).limit(MAX_HOT_KEYS).toArrow()["key"].combine_chunks()
    )


def _pack_postings_by_shard(
    read: Reader, shards: int, hot: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for postings in read(batches):
        doc_ids, keys, _ = postings
        partition_keys = keys.copy()
        is_hot = _isin(keys, hot)
        partition_keys[is_hot] = splitmix64(keys[is_hot] + doc_ids[is_hot])
        shard = (((partition_keys & 0xFFFFFFFF) * shards) >> 32).astype(
            np.min_scalar_type(shards)
        )
        order = np.argsort(shard, kind="stable")
        postings = postings.take(order, axis=1)
        shard = shard[order]
        bounds = run_offsets(change_mask(shard))
        yield pa.record_batch(
            {
                "shard": shard[bounds[:-1]].astype(np.int32),
                "postings": _serialize_postings(postings, bounds),
            }
        )


def _serialize_postings(postings: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each run of postings to one binary value.

    Vectorized across runs because, with very many shards, each run may be a single posting.
    """
    values = np.empty(postings.size, np.int64)
    for field, indices in zip(postings, _packed_field_indices(bounds), strict=True):
        values[indices] = field
    offsets = (bounds * _POSTING_BYTES).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _deserialize_postings(serialized: pa.ChunkedArray) -> np.ndarray:
    chunks = [utf8_bytes(chunk.cast(pa.binary())) for chunk in serialized.chunks]
    chunk_offsets = lengths_to_offsets(
        [len(data) // _POSTING_BYTES for data, _ in chunks]
    )
    postings = np.empty((3, chunk_offsets[-1]), np.int64)
    for (data, offsets), (start, end) in zip(
        chunks, pairwise(chunk_offsets), strict=True
    ):
        for field, indices in zip(
            postings, _packed_field_indices(offsets // _POSTING_BYTES), strict=True
        ):
            field[start:end] = data.view(np.int64)[indices]
    return postings


def _packed_field_indices(bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the buffer indices of the document ids, keys and details. Each run is columnar, which compresses best."""
    lengths = np.diff(bounds)
    return (
        concat_ranges(3 * bounds[:-1] + field * lengths, lengths) for field in range(3)
    )


def _filter_shared_postings(hot: pa.Array, shard: pa.Table) -> pa.Table:
    postings = _deserialize_postings(shard["postings"])
    sorted_keys = np.sort(postings[1])
    candidate_keys = pa.concat_arrays(
        [pa.array(sorted_keys[~change_mask(sorted_keys)]), hot]
    )
    postings = postings.compress(_isin(postings[1], candidate_keys), axis=1)
    postings = postings.take(np.lexsort(postings[[2, 0, 1]]), axis=1)
    doc_ids, keys, details = postings.compress(change_mask(*postings), axis=1)

    offsets = run_offsets(change_mask(keys))
    key_idx = list_parent_indices(offsets)
    n_docs = segment_sums(change_mask(keys, doc_ids), offsets)[key_idx]
    first_idx = offsets[key_idx]
    is_hot = _isin(keys, hot)
    columns = {"doc_id": doc_ids, "key": keys, "detail": details, "n_docs": n_docs}
    columns |= {
        "first_doc": doc_ids[first_idx],
        "first_detail": details[first_idx],
        "hot": is_hot,
    }
    return pa.table(columns).filter(is_hot | (n_docs > 1))


def _isin(keys: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(pa.array(keys), value_set).to_numpy(zero_copy_only=False)
