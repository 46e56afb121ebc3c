"""Exact Jaccard self-join of documents on word shingles, using prefix filtering over token combinations.

Shingles are sorted by ascending document frequency. Sufficiently similar sets must overlap early in that order, so
only a prefix of each set is indexed. A rare shingle is a signature by itself. A frequent one would pair documents
that share only boilerplate, so frequent shingles are indexed as pairs and the most frequent as triples, and the
prefix is extended to compensate (Wang et al., 2016).

Duplicate clusters are never expanded into all pairs. Identical sets are deduplicated first. Each document is then
verified against one leader per signature, which connects nearly everything, and only candidates that remain in
different components are paired and verified. No edge that would change a component is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    least,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from fareline.functions.names import column
from fareline.llm.arrays import (
    change_mask,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_offsets,
    splitmix64,
    segment_sums,
)
from fareline.llm.components import with_component, connected_components
from fareline.llm.postings import shared_postings
from fareline.llm.steps import (
    apply_per_document_batch,
    materialize,
    shuffle_partitions,
    prepare_for_skew_join,
)
from fareline.llm.texts import SHINGLE_WORDS, shingles, make_text_udf, text_or_empty
from fareline.operators.frames import repartition_for_parallelism
from fareline.operators.joins import join_lookup

CLASS_LIMITS = (32, 1024)
"""Document frequency limits: shingles are indexed singly up to 32, as pairs up to 1,024, and as triples above that."""

_TILE_SHINGLES = 8_000_000
_SET_SCHEMA = "doc_id LONG, size LONG, shared ARRAY<LONG>, signatures ARRAY<STRUCT<signature: LONG, reach: LONG>>"


def cluster_similar_documents(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = SHINGLE_WORDS,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in the
    connected component. Text is split on ASCII whitespace and only A-Z is lowercased; a text shorter than a shingle
    counts as one shingle. Shingles are compared by 64-bit hash. ``class_limits`` only affects performance.

    Null or blank text has no shingles and matches nothing. A row with a null ID matches nothing and has a null
    component. Rows sharing an ID are treated as one document; if their texts differ, the one with the smallest hash
    is compared. Other columns are ignored, text is never truncated, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    texts = texts.withColumn("version", xxhash64("text"))

    summary_udf = make_text_udf(
        partial(_summarize_shingle_sets, shingle_words),
        "size LONG, digest_1 LONG, digest_2 LONG",
    )
    summaries = materialize(
        texts.withColumn("set", summary_udf("text")).select(
            "doc_id", "version", "set.*"
        ),
        "profiles",
    )
    members = materialize(_group_identical_sets(summaries), "members")
    representatives = members.filter(col("doc_id") == col("original"))

    postings = shared_postings(
        join_lookup(texts, representatives, ["doc_id", "version"], "left_semi").select(
            "doc_id", "text"
        ),
        partial(_extract_set_postings, shingle_words),
        expected=representatives.agg(F.sum("size")).first()[0] or 0,
    ).select("doc_id", "key", "n_docs", col("detail").alias("size"))
    sets = materialize(
        apply_per_document_batch(
            postings, partial(_index_sets, min_similarity, class_limits), _SET_SCHEMA
        ),
        "sets",
    )
    index = sets.select("doc_id", "size", inline("signatures"))

    components = connected_components(
        _verify_pairs(_pairs_with_leaders(index), sets, min_similarity)
    )
    cross_edges = _verify_pairs(
        _pairs_across_components(with_component(index, components, "doc_id")),
        sets,
        min_similarity,
    )
    if not cross_edges.isEmpty():
        components = connected_components(cross_edges.union(components))

    clusters = with_component(members, components, "original").select(
        "doc_id", "component"
    )
    return summaries.join(clusters, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row with the smallest ID, unchanged, from each cluster found by :func:`cluster_similar_documents`.

    Among rows sharing an ID, the one whose text was compared is kept, regardless of partitioning. Rows with a null
    ID belong to no cluster and are all kept.
    """
    rows = docs.select(
        column(id_column).cast("long").alias("doc_id"), struct("*").alias("row")
    )
    texts = docs.select(
        column(id_column).alias("doc_id"), column(text_column).alias("text")
    )
    clusters = cluster_similar_documents(
        repartition_for_parallelism(texts, "doc_id"), threshold
    ).filter(col("doc_id").isNotNull())
    row_counts = clusters.groupBy("doc_id", "component_id").agg(
        F.count("*").alias("rows")
    )
    is_representative = col("doc_id") == col("component_id")
    # Most IDs represent their own cluster and have a single row, so materialize only the rest.
    duplicate_ids = materialize(
        row_counts.filter(~is_representative | (col("rows") > 1)), "copies"
    )
    deduplicated = join_lookup(rows, duplicate_ids, "doc_id", "left_anti")
    if not duplicate_ids.filter(is_representative).isEmpty():
        text = text_or_empty("text")
        same_id_rows = join_lookup(
            rows, duplicate_ids.filter(is_representative), "doc_id", "left_semi"
        )
        sort_key = struct(~text.rlike(r"\S"), xxhash64(text), xxhash64(to_json("row")))
        same_id_rows = same_id_rows.withColumn("text", col("row")[text_column]).groupBy(
            "doc_id"
        )
        deduplicated = deduplicated.unionByName(
            same_id_rows.agg(min_by("row", sort_key).alias("row"))
        )
    return deduplicated.select("row.*")


def _shingle_sets(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = shingles(texts, width)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = change_mask(hashes, list_parent_indices(offsets))
    return hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def _summarize_shingle_sets(width: int, texts: pa.Array) -> pa.Array:
    """Return the size and a 128-bit digest of each text's shingle set."""
    hashes, offsets = _shingle_sets(width, texts)
    fields = [
        np.diff(offsets),
        segment_sums(hashes, offsets),
        segment_sums(splitmix64(hashes), offsets),
    ]
    return pa.StructArray.from_arrays(fields, ["size", "digest_1", "digest_2"])


def _extract_set_postings(
    width: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, offsets = _shingle_sets(width, texts)
    text_indices = list_parent_indices(offsets)
    return text_indices, hashes, np.diff(offsets)[text_indices]


def _group_identical_sets(summaries: DataFrame) -> DataFrame:
    """Return each document that has shingles, with ``original`` set to the smallest ID with an identical set."""
    digest_columns = ["digest_1", "digest_2"]
    min_version = F.min(struct("version", "size", *digest_columns)).alias("chosen")
    valid_docs = summaries.filter(col("doc_id").isNotNull() & (col("size") > 0))
    valid_docs = (
        valid_docs.groupBy("doc_id").agg(min_version).select("doc_id", "chosen.*")
    )
    representatives = valid_docs.groupBy(*digest_columns).agg(
        F.min("doc_id").alias("original")
    )
    return valid_docs.join(prepare_for_skew_join(representatives), digest_columns).drop(
        *digest_columns
    )


def _min_overlap(threshold: Fraction, size: np.ndarray) -> np.ndarray:
    """Return the minimum overlap a set of this size needs to match, which is also the minimum size of a match."""
    return -(-size * threshold.numerator // threshold.denominator)


def _index_sets(
    threshold: Fraction, class_limits: tuple[int, ...], postings: pa.Table
) -> pa.Table:
    """Return one row of shared shingles and signatures per document that shares enough shingles to have a match."""
    doc_ids, keys, n_docs, sizes = (
        postings[name].to_numpy() for name in ("doc_id", "key", "n_docs", "size")
    )
    _, doc_indices, n_shared = np.unique(
        doc_ids, return_inverse=True, return_counts=True
    )
    rows = np.flatnonzero(n_shared[doc_indices] >= _min_overlap(threshold, sizes))
    rows = rows[np.lexsort((keys[rows], n_docs[rows], doc_ids[rows]))]
    doc_ids = doc_ids[rows]
    keys = keys[rows]
    sizes = sizes[rows]
    freq_classes = np.searchsorted(class_limits, n_docs[rows]) + 1
    offsets = run_offsets(change_mask(doc_ids))

    entries = [
        np.empty((3, 0), np.int64),
        *_generate_signatures(
            threshold, len(class_limits) + 1, doc_ids, keys, freq_classes, sizes
        ),
    ]
    entries = np.hstack(entries)
    last_tokens, signatures, max_match_sizes = entries.take(
        np.argsort(entries[0]), axis=1
    )
    signatures = pa.StructArray.from_arrays(
        [signatures, max_match_sizes], ["signature", "reach"]
    )
    return pa.table(
        {
            "doc_id": doc_ids[offsets[:-1]],
            "size": sizes[offsets[:-1]],
            "shared": pa.ListArray.from_arrays(offsets, keys),
            "signatures": pa.ListArray.from_arrays(
                np.searchsorted(last_tokens, offsets), signatures
            ),
        }
    )


def _generate_signatures(
    threshold: Fraction,
    n_classes: int,
    doc_ids: np.ndarray,
    keys: np.ndarray,
    freq_classes: np.ndarray,
    sizes: np.ndarray,
) -> Iterator[np.ndarray]:
    """Generate the token combinations in each set's prefix, given its shared tokens in ascending frequency order.

    Yields three-row matrices: the index of each combination's last token, its hash, and its ``reach``, the size of
    the largest matching set for which the prefix must extend that far.

    Tokens in frequency class k are hashed into buckets and combined only within a bucket, which keeps the number of
    combinations close to the number of tokens. A set that shares no combination from a bucket of t tokens is missing
    at least t - k + 1 of them; the prefix ends once that total exceeds what a match can be missing. The bucket count
    depends on the level, floor(log2(size)), of the smaller set in a pair, so each set is indexed at every level a
    match can have.
    """
    size_level = np.frexp(sizes)[1].astype(np.int64) - 1
    min_match_size = _min_overlap(threshold, sizes)
    for level_offset in count():
        rows = np.flatnonzero((2 << size_level) >> level_offset > min_match_size)
        if not len(rows):
            return
        level = size_level[rows] - level_offset
        size = sizes[rows]
        # Uncounted tokens (k - 1 per bucket) may use up to half of the smallest set's required overlap.
        n_buckets = (_min_overlap(threshold, 1 << level) - 1) // max(
            1, n_classes * (n_classes - 1)
        )
        arity = np.where(n_buckets > 0, freq_classes[rows], 1)
        bucket = np.where(
            arity > 1, keys[rows] % np.maximum(n_buckets, 1) * n_classes + arity, 0
        )

        bucket_order = np.lexsort((bucket, doc_ids[rows]))
        bucket_offsets = run_offsets(
            change_mask(doc_ids[rows][bucket_order], bucket[bucket_order])
        )
        bucket_start = bucket_offsets[list_parent_indices(bucket_offsets)]
        is_counted = np.empty(len(rows), bool)
        is_counted[bucket_order] = (
            np.arange(len(rows)) - bucket_start >= arity[bucket_order] - 1
        )

        offsets = run_offsets(change_mask(doc_ids[rows]))
        running_count = lengths_to_offsets(is_counted)
        doc_indices = list_parent_indices(offsets)
        max_overlap = np.diff(offsets)[doc_indices] - (
            running_count[:-1] - running_count[offsets[doc_indices]]
        )
        max_match_size = (
            max_overlap
            * (threshold.numerator + threshold.denominator)
            // threshold.numerator
            - size
        )
        max_match_size = (
            np.minimum(max_match_size, (2 << level) - 1)
            if level_offset
            else max_match_size
        )
        in_prefix = is_counted & (
            max_match_size >= np.maximum(min_match_size[rows], 1 << level)
        )

        bucket_keys = keys[rows][bucket_order]
        for k in range(1, n_classes + 1):
            last = first = np.flatnonzero((in_prefix & (arity == k))[bucket_order])
            hash_sum = bucket_keys[last]
            for _ in range(k - 1):
                n_choices = first - bucket_start[first]
                first = concat_ranges(bucket_start[first], n_choices)
                last = np.repeat(last, n_choices)
                hash_sum = np.repeat(hash_sum, n_choices) + bucket_keys[first]
            last = bucket_order[last]
            yield np.stack([rows[last], hash_sum + level[last], max_match_size[last]])


def _pairs_with_leaders(index: DataFrame) -> DataFrame:
    """Pair each document with the leader of each of its signatures: the one with the highest ``reach / size``."""
    sort_key = struct(
        (col("reach") / col("size")).alias("slack"), "doc_id", "size", "reach"
    )
    leaders = (
        index.filter(col("reach") >= col("size"))
        .groupBy("signature")
        .agg(F.max(sort_key).alias("leader"))
    )
    size_filter = (col("leader.size") <= col("reach")) & (
        col("size") <= col("leader.reach")
    )
    pairs = index.join(prepare_for_skew_join(leaders), "signature").filter(
        size_filter & (col("doc_id") != col("leader.doc_id"))
    )
    return pairs.selectExpr(
        "greatest(doc_id, leader.doc_id) AS a",
        "least(doc_id, leader.doc_id) AS b",
        "size + leader.size AS sizes",
    ).selectExpr("*", "a AS component_a", "b AS component_b")


def _pairs_across_components(index: DataFrame) -> DataFrame:
    """Return all candidate pairs whose documents are in different components.

    The documents for each signature are first aggregated to one row per component and size. Members of a large
    cluster join against those few rows and same-component matches are dropped, which avoids a quadratic self-join.
    """
    group_keys = ["signature", "component_b", "size_b"]
    smaller_sets = index.filter(col("reach") >= col("size")).selectExpr(
        "signature",
        "doc_id AS b",
        "component AS component_b",
        "size AS size_b",
        "reach AS reach_b",
    )
    groups = smaller_sets.groupBy(*group_keys).agg(F.max("reach_b").alias("best_reach"))
    group_matches = index.join(groups, "signature").filter(
        (col("component") != col("component_b"))
        & (col("size_b") <= least("size", "reach"))
        & (col("size") <= col("best_reach"))
    )
    pairs = group_matches.join(smaller_sets, group_keys).filter(
        col("size") <= col("reach_b")
    )
    pairs = pairs.filter((col("size_b") < col("size")) | (col("b") < col("doc_id")))
    return pairs.selectExpr(
        "doc_id AS a",
        "b",
        "size + size_b AS sizes",
        "component AS component_a",
        "component_b",
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges between the components of all candidate pairs that meet the similarity threshold.

    Pairs are hash-partitioned into a grid by their two document IDs, so each set is shuffled once per tile that
    needs it rather than once per pair. Oversized tiles are split further.
    """
    pairs = materialize(pairs.distinct(), "candidates")
    total_shingles = pairs.agg(F.sum("sizes")).first()[0] or 0
    grid_size = math.ceil(
        math.sqrt(max(4 * shuffle_partitions(pairs), total_shingles / _TILE_SHINGLES))
    )
    pairs = pairs.withColumn(
        "square",
        pmod(xxhash64("a"), grid_size) * grid_size + pmod(xxhash64("b"), grid_size),
    )
    split_counts = pairs.groupBy("square").agg(
        ceil(F.sum("sizes") / _TILE_SHINGLES).alias("parts")
    )
    pairs = pairs.join(prepare_for_skew_join(split_counts), "square").withColumn(
        "part", pmod(xxhash64("a", "b"), "parts")
    )

    tile_keys = ["square", "part"]
    tile_sets = pairs.select(
        *tile_keys, explode(array("a", "b")).alias("doc_id")
    ).distinct()
    tile_sets = tile_sets.join(sets.select("doc_id", "shared"), "doc_id").toDF(
        "doc_id", "in_square", "in_part", "shared"
    )
    tiles = pairs.groupBy(*tile_keys).cogroup(tile_sets.groupBy("in_square", "in_part"))
    edges = tiles.applyInArrow(
        lambda left, right: _verify_tile(threshold, left, right), "a LONG, b LONG"
    )
    return materialize(edges, "edges")


def _verify_tile(threshold: Fraction, pairs: pa.Table, sets: pa.Table) -> pa.Table:
    shared_by_doc = {
        doc_id: keys.values.to_numpy()
        for doc_id, keys in zip(sets["doc_id"].to_pylist(), sets["shared"], strict=True)
    }
    edges = set()
    columns = (
        pairs[name].to_numpy().tolist()
        for name in ("a", "b", "sizes", "component_a", "component_b")
    )
    for a, b, total_size, component_a, component_b in zip(*columns, strict=True):
        if (component_a, component_b) not in edges:
            overlap = len(
                np.intersect1d(shared_by_doc[a], shared_by_doc[b], assume_unique=True)
            )
            if (
                overlap * threshold.denominator
                >= (total_size - overlap) * threshold.numerator
            ):
                edges.add((component_a, component_b))
    return pa.table(list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["a", "b"])
