"""Remove exact and near-duplicate passages across documents using compact windows (Peng et al., 2023).

Each document is tokenized into word shingles. For a given hash function, all subsequences that contain a node of
the tokens' Cartesian tree and stay inside its subtree have that token as their min-hash, so one *compact window*
represents all of them. Only subtrees at least as wide as a passage are needed, about one per 23 tokens.

Each window is matched only to the first window in the corpus with the same min-hash, so the number of matches is
linear rather than quadratic in the number of duplicates. Where matched windows from enough hash functions overlap,
the candidate passage and its source are fetched and verified by Jaccard similarity.

Matching only the first window can miss duplicates when that window merely resembles them, so two more passes follow.
First, unverified passages on which all hash functions agree are compared with each other for exact matches.
Second, the remaining segments ("pieces") in and around the candidates are compared with every distinct excerpt of
an earlier document that could meet the threshold, looked up by their rarest tokens.
Pieces and excerpts are compared in tiles of bounded size, so their pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from fareline.functions.names import column
from fareline.llm.arrays import (
    change_mask,
    merge_intervals,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from fareline.llm.postings import shared_postings, shared_postings_of_rows
from fareline.llm.spans import replace_spans
from fareline.llm.steps import (
    SHARD_ROWS,
    apply_per_document_batch,
    materialize,
    shuffle_partitions,
    prepare_for_skew_join,
)
from fareline.llm.texts import (
    SHINGLE_WORDS,
    code_points,
    shingles,
    iter_batch_slices,
    text_or_empty,
)
from fareline.storage import working_folder

TILE_TOKENS = 1 << 18
_BYTES_PER_WORD = 5
_LOW_32_MASK = 0xFFFFFFFF
_ROUNDING_TOLERANCE = 1e-6
_CANDIDATE_SCHEMA = """
    doc_id LONG, start LONG, end LONG, source_id LONG, source_start LONG, source_end LONG, unanimous ARRAY<LONG>"""
_FINDING_SCHEMA = (
    "doc_id LONG, start LONG, end LONG, source_id LONG, leftovers ARRAY<LONG>"
)
_REGION_SCHEMA = "doc_id LONG, start LONG, tokens ARRAY<LONG>, uncut ARRAY<STRUCT<first: INT, length: INT>>"
_PIECE_SCHEMA = "doc_id LONG, start LONG, tokens ARRAY<LONG>, probes ARRAY<LONG>, families ARRAY<LONG>"
_REPEAT_SCHEMA = "doc_id LONG, start LONG, end LONG, source_id LONG"
_PASSAGES_SCHEMA = (
    "ARRAY<STRUCT<start: LONG, end: LONG, n_words: LONG, source_id: LONG>>"
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match criteria and recall settings for duplicate passage detection.

    A passage has at least ``min_words`` words and a Jaccard similarity of at least ``threshold`` with its source. It
    becomes a candidate where ``min_votes`` of the ``hashes`` agree. With the defaults, candidate recall is 100% for
    exact duplicates and 97% for spans of ``min_words`` that are right at the threshold.
    """

    min_words: int = 50
    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    hashes: int = 8
    min_votes: int = 4

    def __post_init__(self) -> None:
        if not (1 <= self.width < 1 << 16 and 1 <= self.min_votes <= self.hashes):
            raise ValueError(
                "a passage has 1 to 65,535 shingles, and needs between one vote and those of all hashes"
            )

    @property
    def width(self) -> int:
        """Minimum passage length in tokens."""
        return self.min_words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame,
    search: PassageSearchConfig | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove from each document the passages that also occur in a document with a lower id.

    Returns one row per input row: ``doc_id``; ``text`` without those passages; ``passages``, which lists their
    ``start`` and ``end`` in code points of the original text, ``n_words`` and lowest ``source_id``; and ``is_source``,
    whether a passage of this document was removed from another. No run of ``min_words`` remains intact in two
    documents. Words are compared as in :func:`fareline.llm.texts.shingles`. Passages repeated only within one
    document are kept.

    Null, empty and short texts and rows with a null id are returned unchanged. Rows sharing an id are treated as one
    document and have the same word positions removed. Other columns are ignored, texts are not truncated, and empty
    input produces empty output.
    """
    search = search or PassageSearchConfig()
    input_df = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        column(text_column).alias("text"),
    )
    texts = input_df.filter(col("doc_id").isNotNull()).withColumn(
        "text", text_or_empty("text")
    )

    n_words = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    with working_folder(docs.sparkSession, "windows") as work_dir:
        n_windows = 2 * search.hashes * n_words // search.width
        windows = shared_postings(
            texts, partial(_window_postings, search), n_windows, work_dir
        ).drop("key", "n_docs")
        matches = windows.filter(
            (col("doc_id") != col("first_doc")) | (col("detail") != col("first_detail"))
        )
        candidates = materialize(
            apply_per_document_batch(
                matches, partial(_find_candidates, search), _CANDIDATE_SCHEMA
            ),
            "candidates",
        )
    with working_folder(docs.sparkSession, "excerpts") as work_dir:
        pairs = _with_tokens(candidates, texts, search, work_dir)
        findings = materialize(
            pairs.mapInArrow(partial(_verify_candidates, search), _FINDING_SCHEMA),
            "findings",
        )

    verified = findings.filter(col("source_id").isNotNull()).drop("leftovers")
    repeats = materialize(
        verified.unionByName(_find_remaining_exact_repeats(findings, search.width)),
        "repeats",
    )
    with working_folder(docs.sparkSession, "regions") as work_dir:
        regions = _deduplicate_regions(
            _build_regions(candidates, repeats, texts, search), work_dir
        )
        repeats = repeats.unionByName(
            materialize(
                _find_remaining_similar_repeats(regions, search, work_dir),
                "near_repeats",
            )
        )
    repeats_by_doc = repeats.groupBy("doc_id").agg(
        collect_list(struct("start", "end", "source_id")).alias("repeats")
    )
    sources = repeats.select(
        col("source_id").alias("doc_id"), lit(True).alias("is_source")
    ).distinct()

    @arrow_udf(_PASSAGES_SCHEMA)
    def locate(text: pa.Array, repeat_spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _locate_passages(search, text[batch], repeat_spans[batch])
                for batch in iter_batch_slices(text)
            ]
        )

    affected_text = when(col("repeats").isNull(), "").otherwise(text_or_empty("text"))
    annotated = input_df.join(repeats_by_doc, "doc_id", "left").join(
        sources, "doc_id", "left"
    )
    annotated = annotated.withColumn(
        "passages", locate(affected_text, coalesce("repeats", F.array()))
    )
    return annotated.select(
        "doc_id",
        replace_spans(col("text"), col("passages"), lambda _: lit("")).alias("text"),
        "passages",
        col("is_source").isNotNull().alias("is_source"),
    )


def compact_windows(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Find the nodes of each list's Cartesian tree whose subtree has at least ``width`` elements.

    Returns three rows: subtree start, node position and subtree end. On ties, the leftmost value is the
    ancestor. All trees are built together, top-down, one level at a time.
    """
    nodes = _possible_minima(values, width)
    list_indices = np.searchsorted(offsets, nodes, "right") - 1
    starts = offsets[list_indices]
    ends = offsets[list_indices + 1]
    windows = [np.empty((3, 0), np.int64)]
    while (is_wide_enough := ends - starts >= width).any():
        nodes = nodes[is_wide_enough]
        starts = starts[is_wide_enough]
        ends = ends[is_wide_enough]
        subtree_offsets = run_offsets(change_mask(starts))
        node_values = values[nodes]
        is_root = node_values == np.repeat(
            np.minimum.reduceat(node_values, subtree_offsets[:-1]),
            np.diff(subtree_offsets),
        )
        # Equal minima form a chain of right children. Process it in one step so that repeated values add no depth.
        roots = np.concatenate([[-1], nodes[is_root], [len(values)]])
        roots_before = np.cumsum(is_root) - is_root
        starts = np.maximum(starts, roots[roots_before] + 1)
        windows.append(np.stack([starts[is_root], roots[1:-1], ends[is_root]]))
        ends = np.where(is_root, starts, np.minimum(ends, roots[roots_before + 1]))
    windows = np.hstack(windows)
    return windows.compress(windows[2] - windows[0] >= width, axis=1)


def _possible_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the positions of the sliding-window minima. Only these can have a subtree of at least ``width``."""

    def rolling_reduce(ufunc: np.ufunc, array: np.ndarray) -> np.ndarray:
        window_size = 1
        while window_size < width:
            step = min(window_size, width - window_size)
            array = ufunc(array[:-step], array[step:])
            window_size = window_size + step
        return array

    if len(values) < width:
        return np.empty(0, np.int64)
    return np.flatnonzero(
        rolling_reduce(
            np.maximum, np.pad(rolling_reduce(np.minimum, values), width - 1)
        )
        == values
    )


def _window_postings(
    search: PassageSearchConfig, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one posting per compact window, keyed by hash function and min-hash.

    A longer passage is a sequence of minimum-length ones, so the detail only needs their range of start positions.
    It packs the node's position and the distances from the node back to the first and last start.
    """
    tokens, offsets = shingles(texts, search.shingle_words)
    postings = []
    for multiplier in splitmix64(np.arange(1, search.hashes + 1)) | 1:
        starts, nodes, ends = compact_windows(
            ((tokens * multiplier) >> 32).astype(np.uint32), offsets, search.width
        )
        first = np.minimum(nodes - starts, search.width - 1)
        last = np.maximum(nodes + search.width - ends, 0)
        postings.append(
            np.stack(
                [nodes, splitmix64(tokens[nodes] + multiplier), first << 16 | last]
            )
        )
    postings = np.hstack(postings)
    nodes, keys, extents = postings.take(np.argsort(postings[0]), axis=1)
    text_indices = np.searchsorted(offsets, nodes, "right") - 1
    return text_indices, keys, (nodes - offsets[text_indices]) << 32 | extents


def _find_candidates(search: PassageSearchConfig, windows: pa.Table) -> pa.Table:
    """Interval-join each document's matched windows and return the candidate token ranges."""
    column_names = ("doc_id", "detail", "first_doc", "first_detail")
    doc_ids, details, source_ids, source_details = (
        windows[name].to_numpy() for name in column_names
    )
    shifts = np.where(
        source_ids == doc_ids, 0, (source_details >> 32) - (details >> 32)
    )
    # Pack the document index into the high 32 bits so that a single sweep handles all documents.
    unique_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    nodes = doc_indices << 32 | details >> 32
    starts = nodes - (details >> 16 & 0xFFFF)
    ends = nodes - (details & 0xFFFF) + 1

    unanimous = np.column_stack(
        _intervals_with_min_coverage(starts, ends, search.hashes)
    ).ravel()
    quorum_starts, quorum_ends = _intervals_with_min_coverage(
        starts, ends, search.min_votes
    )
    first = np.searchsorted(quorum_ends, starts, "right")
    last = np.searchsorted(quorum_starts, ends) - 1
    rows = np.flatnonzero(first <= last)
    rows = rows[
        np.lexsort((starts[rows], shifts[rows], source_ids[rows], doc_ids[rows]))
    ]
    starts = np.maximum(starts[rows], quorum_starts[first[rows]]) & _LOW_32_MASK
    ends = (
        (np.minimum(ends[rows], quorum_ends[last[rows]]) & _LOW_32_MASK)
        + search.width
        - 1
    )
    candidates = _merge_overlapping_ranges(
        doc_ids[rows], source_ids[rows], shifts[rows], starts, ends
    )

    # Attach to each candidate the bounds of its subintervals on which all hash functions agree.
    doc_offsets = np.searchsorted(unique_ids, candidates["doc_id"]) << 32
    first = np.searchsorted(unanimous[1::2], doc_offsets + candidates["start"], "right")
    lengths = 2 * (
        np.searchsorted(unanimous[::2], doc_offsets + candidates["end"]) - first
    )
    bounds = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths),
        unanimous[concat_ranges(2 * first, lengths)] & _LOW_32_MASK,
    )
    return pa.table(candidates | {"unanimous": bounds})


def _intervals_with_min_coverage(
    starts: np.ndarray, ends: np.ndarray, min_coverage: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intervals covered by at least ``min_coverage`` of the input intervals."""
    overlap_starts = np.sort(starts)[min_coverage - 1 :]
    overlap_ends = np.sort(ends)[: len(overlap_starts)]
    return merge_intervals(
        overlap_starts[overlap_starts < overlap_ends],
        overlap_ends[overlap_starts < overlap_ends],
    )


def _merge_overlapping_ranges(
    doc_ids: np.ndarray,
    source_ids: np.ndarray,
    shifts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict:
    """Merge ranges that overlap in both documents: first at the same shift, then across insertions and deletions."""
    diagonals = run_offsets(change_mask(doc_ids, source_ids, shifts))
    base_offsets = list_parent_indices(diagonals) << 32
    starts, ends = merge_intervals(base_offsets + starts, base_offsets + ends)
    rows = diagonals[starts >> 32]
    starts = starts & _LOW_32_MASK
    ends = ends & _LOW_32_MASK
    order = np.lexsort((starts, source_ids[rows], doc_ids[rows]))
    rows = rows[order]
    starts = starts[order]
    ends = ends[order]

    bounds_by_prefix = {
        "": (starts, ends),
        "source_": (np.maximum(starts + shifts[rows], 0), ends + shifts[rows]),
    }
    is_group_start = change_mask(doc_ids[rows], source_ids[rows])
    for low, high in bounds_by_prefix.values():
        is_group_start[1:] |= (low[1:] > high[:-1]) | (high[1:] < low[:-1])
    group_starts = np.flatnonzero(is_group_start)
    columns = {
        "doc_id": doc_ids[rows[group_starts]],
        "source_id": source_ids[rows[group_starts]],
    }
    for prefix, (low, high) in bounds_by_prefix.items():
        columns |= {
            f"{prefix}start": np.minimum.reduceat(low, group_starts),
            f"{prefix}end": np.maximum.reduceat(high, group_starts),
        }
    return columns


def _with_tokens(
    candidates: DataFrame, texts: DataFrame, search: PassageSearchConfig, work_dir: str
) -> DataFrame:
    """Add the tokens of each candidate and of its source.

    Each distinct range is read once, no matter how many candidates reference it. To limit skew, the ranges of a
    heavily referenced document are split across tasks.
    """
    doc_keys = ["doc_id", "start", "end"]
    source_keys = ["source_id", "source_start", "source_end"]
    ranges = (
        candidates.select(*doc_keys).union(candidates.select(*source_keys)).distinct()
    )
    shard_counts = ranges.groupBy("doc_id").agg(
        ceil(F.sum(col("end") - col("start")) / SHARD_ROWS).alias("parts")
    )
    shards = prepare_for_skew_join(
        ranges.join(prepare_for_skew_join(shard_counts), "doc_id")
    )
    shards = shards.groupBy("doc_id", pmod(xxhash64("start", "end"), "parts"))
    ranges = shards.agg(collect_list(struct("start", "end")).alias("ranges")).select(
        "doc_id", "ranges"
    )
    excerpts = texts.join(materialize(ranges, "ranges", work_dir), "doc_id").mapInArrow(
        partial(_extract_excerpts, search.shingle_words),
        "id LONG, first LONG, last LONG, excerpt ARRAY<LONG>",
    )
    excerpts = materialize(excerpts, "excerpts", work_dir)
    return candidates.join(
        excerpts.toDF(*source_keys, "source_tokens"), source_keys
    ).join(excerpts.toDF(*doc_keys, "tokens"), doc_keys)


def _extract_excerpts(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_batch_slices(batch["text"]):
            tokens, offsets = shingles(batch["text"][rows], shingle_words)
            text_indices, (starts, ends) = _flatten(batch["ranges"][rows])
            lengths = np.maximum(
                np.minimum(ends, np.diff(offsets)[text_indices]) - starts, 0
            )
            excerpts = tokens[concat_ranges(offsets[text_indices] + starts, lengths)]
            columns = {
                "id": batch["doc_id"][rows].take(text_indices),
                "first": starts,
                "last": ends,
            }
            yield pa.record_batch(
                columns
                | {
                    "excerpt": pa.ListArray.from_arrays(
                        lengths_to_offsets(lengths), excerpts
                    )
                }
            )


def _verify_candidates(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a row per verified passage, and a row of sliding-window hashes per unverified unanimous span."""
    schema = pa.schema(
        [
            *((name, pa.int64()) for name in ("doc_id", "start", "end", "source_id")),
            ("leftovers", pa.list_(pa.int64())),
        ]
    )
    for batch in batches:
        findings = []
        candidates = batch.select(
            ["doc_id", "start", "source_id", "unanimous"]
        ).to_pylist()
        for candidate, tokens, source in zip(
            candidates, batch["tokens"], batch["source_tokens"], strict=True
        ):
            doc_id, start, source_id, unanimous = candidate.values()
            tokens = tokens.values.to_numpy()
            source = source.values.to_numpy()
            window_hashes = _hash_token_windows(tokens, search.width)
            is_unverified = np.zeros(len(window_hashes), bool)
            for first, last in zip(unanimous[::2], unanimous[1::2], strict=True):
                is_unverified[max(first - start, 0) : last - start] = True
            for first, last in (
                _repeated_stretches(search, tokens, source)
                if doc_id != source_id
                else ()
            ):
                findings.append(
                    {
                        "doc_id": doc_id,
                        "start": start + first,
                        "end": start + last,
                        "source_id": source_id,
                    }
                )
                is_unverified[max(first - search.width + 1, 0) : last] = False
            for first, last in _covered_spans(is_unverified, 1):
                findings.append(
                    {
                        "doc_id": doc_id,
                        "start": start + first,
                        "leftovers": window_hashes[first:last].copy(),
                    }
                )
        yield pa.RecordBatch.from_pylist(findings, schema)


def _repeated_stretches(
    search: PassageSearchConfig, tokens: np.ndarray, source: np.ndarray
) -> list[tuple[int, int]]:
    """Return the span from the first to the last shared token if it meets the threshold, else the subspans that do."""
    if min(len(tokens), len(source)) < search.width:
        return []
    is_shared = _isin(tokens, source)
    positions = np.flatnonzero(is_shared)
    if not len(positions) or positions[-1] - positions[0] + 1 < search.width:
        return []
    source_positions = np.flatnonzero(_isin(source, tokens))
    n_shared = change_mask(np.sort(tokens[positions])).sum()
    n_union = change_mask(
        np.sort(
            np.append(
                tokens[positions[0] : positions[-1] + 1],
                source[source_positions[0] : source_positions[-1] + 1],
            )
        )
    ).sum()
    if n_shared >= search.threshold * n_union:
        return [(int(positions[0]), int(positions[-1]) + 1)]
    if not _dense_passage_mask(search, is_shared, _first_occurrence_mask(tokens)).any():
        return []
    exact_spans = _covered_spans(
        _isin(
            _hash_token_windows(tokens, search.width),
            _hash_token_windows(source, search.width),
        ),
        search.width,
    )
    return sorted(
        {*_find_similar_spans(search, tokens, source, positions), *exact_spans}
    )


def _find_similar_spans(
    search: PassageSearchConfig,
    tokens: np.ndarray,
    source: np.ndarray,
    shared_positions: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Yield the longest similar passage starting at each run of shared tokens, unless it is already covered.

    Aligned run lengths prefilter the possible end positions, which are then verified by exact Jaccard similarity.
    """
    starts, source_starts, lengths = _aligned_runs(tokens, source, shared_positions)
    ends = starts + lengths
    source_ends = source_starts + lengths
    prefix_sums = lengths_to_offsets(lengths)
    suffix_max = np.maximum.accumulate(
        (prefix_sums[1:] - search.threshold * ends)[::-1]
    )
    stops = len(starts) - np.searchsorted(
        suffix_max, prefix_sums[:-1] - search.threshold * starts - _ROUNDING_TOLERANCE
    )
    covered_end = 0
    for run, (start, stop) in enumerate(
        zip(starts.tolist(), stops.tolist(), strict=True)
    ):
        min_end = max(start + search.width, covered_end + 1)
        if stop <= run or ends[stop - 1] < min_end:
            continue
        low = np.minimum.accumulate(source_starts[run:stop])
        high = np.maximum.accumulate(source_ends[run:stop])
        n_shared = prefix_sums[run + 1 : stop + 1] - prefix_sums[run]
        is_candidate = n_shared >= search.threshold * (
            ends[run:stop] - start + high - low - n_shared
        )
        for step in np.flatnonzero(is_candidate & (ends[run:stop] >= min_end))[::-1]:
            end = int(ends[run + step])
            if (
                _jaccard(tokens[start:end], source[low[step] : high[step]])
                >= search.threshold
            ):
                yield start, end
                covered_end = end
                break


def _aligned_runs(
    tokens: np.ndarray, source: np.ndarray, shared_positions: np.ndarray
) -> np.ndarray:
    """Align runs of shared tokens with the source and return three rows: start, source start and length.

    If a run has several matches in the source, prefer the longest, then the one whose shift is closest to the
    previous run's.
    """
    order = np.argsort(source, kind="stable")
    sorted_source = source[order]
    prefix_sums = lengths_to_offsets(tokens)
    source_prefix_sums = lengths_to_offsets(source)
    run_bounds = run_offsets(
        change_mask(shared_positions - np.arange(len(shared_positions)))
    )
    runs, shift, cursor = [], 0, 0
    while cursor < len(shared_positions):
        start = shared_positions[cursor]
        candidates = order[
            sorted_source.searchsorted(tokens[start]) : sorted_source.searchsorted(
                tokens[start], "right"
            )
        ]
        length = 1
        max_length = run_bounds[run_bounds.searchsorted(cursor, "right")] - cursor
        trial_length = max_length
        while length < max_length:
            in_bounds = candidates[candidates + trial_length <= len(source)]
            run_hash = np.diff(prefix_sums[[start, start + trial_length]])
            matches = in_bounds[
                source_prefix_sums[in_bounds + trial_length]
                - source_prefix_sums[in_bounds]
                == run_hash
            ]
            candidates, length, max_length = (
                (matches, trial_length, max_length)
                if len(matches)
                else (candidates, length, trial_length - 1)
            )
            trial_length = (length + max_length + 1) // 2
        source_start = candidates[np.abs(candidates - start - shift).argmin()]
        runs.append((start, source_start, length))
        shift = source_start - start
        cursor = cursor + length
    return np.array(runs).T


def _dense_passage_mask(
    search: PassageSearchConfig, mask: np.ndarray, is_first_occurrence: np.ndarray
) -> np.ndarray:
    """Restrict ``mask`` to passages that start and end on a flagged token and have at least ``threshold`` density.

    Similarity is set-based, so an unflagged token counts against a passage only at its first occurrence.
    """
    scores = np.where(
        mask, 1 - search.threshold, -search.threshold * is_first_occurrence
    )
    cumulative_scores = np.cumsum(scores)
    starts = np.flatnonzero(mask)
    suffix_max = np.maximum.accumulate(np.where(mask, cumulative_scores, -np.inf)[::-1])
    ends = len(mask) - np.searchsorted(
        suffix_max, (cumulative_scores - scores)[starts] - _ROUNDING_TOLERANCE
    )
    passage_ends = np.zeros(len(mask), int)
    passage_ends[starts] = np.where(ends - starts >= search.width, ends, 0)
    return mask & (np.maximum.accumulate(passage_ends) > np.arange(len(mask)))


def _first_occurrence_mask(tokens: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first occurrence of each token."""
    mask = np.zeros(len(tokens), bool)
    mask[np.unique(tokens, return_index=True)[1]] = True
    return mask


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    n_left, n_right, n_union = (
        change_mask(np.sort(values)).sum()
        for values in (left, right, np.append(left, right))
    )
    return (n_left + n_right - n_union) / n_union


def _isin(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    sorted_lookup = np.sort(lookup)
    return sorted_lookup.take(sorted_lookup.searchsorted(values), mode="clip") == values


def _hash_token_windows(tokens: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash of each window of ``width`` tokens."""
    prefix_sums = lengths_to_offsets(tokens)
    return prefix_sums[width:] - prefix_sums[:-width]


def _covered_spans(mask: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Return the merged spans of the windows of ``width`` that start where ``mask`` is true."""
    if not mask.any():
        return []
    starts = np.flatnonzero(mask)
    return list(
        zip(
            *(bounds.tolist() for bounds in merge_intervals(starts, starts + width)),
            strict=True,
        )
    )


def _find_remaining_exact_repeats(findings: DataFrame, width: int) -> DataFrame:
    """Find the unverified minimum-length passages that exactly match one in an earlier document."""
    unverified = findings.select(
        "doc_id", "start", posexplode("leftovers").alias("step", "content")
    )
    id_bounds = unverified.groupBy("content").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    duplicates = unverified.join(
        prepare_for_skew_join(id_bounds.filter(col("source_id") < col("last_id"))),
        "content",
    )
    start = col("start") + col("step")
    return duplicates.filter(col("doc_id") > col("source_id")).select(
        "doc_id", start.alias("start"), (start + width).alias("end"), "source_id"
    )


def _build_regions(
    candidates: DataFrame,
    repeats: DataFrame,
    texts: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Extract the ``tokens`` in and around each candidate and its source.

    ``uncut`` lists the pieces of each region that no known repeat covers and that are long enough to be a passage.
    """

    def collect_spans(spans: DataFrame, name: str) -> DataFrame:
        longest_spans = spans.groupBy("doc_id", "start").agg(F.max("end").alias("end"))
        return longest_spans.groupBy("doc_id").agg(
            collect_list(struct("start", "end")).alias(name)
        )

    ranges = candidates.select("doc_id", "start", "end")
    ranges = ranges.union(candidates.select("source_id", "source_start", "source_end"))
    spans = collect_spans(ranges, "ranges").join(
        collect_spans(repeats, "cuts"), "doc_id", "left"
    )
    spans = spans.withColumn("cuts", coalesce("cuts", F.array()))
    return texts.join(spans, "doc_id").mapInArrow(
        partial(_read_regions, search), _REGION_SCHEMA
    )


def _read_regions(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_spans(
        spans: pa.Array, offsets: np.ndarray, padding: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text_indices, (starts, ends) = _flatten(spans)
        starts = np.maximum(starts - padding, 0)
        ends = np.minimum(ends + padding, np.diff(offsets)[text_indices])
        order = np.lexsort((starts, text_indices))
        order = order[starts[order] < ends[order]]
        starts, ends = merge_intervals(
            (text_indices << 32 | starts)[order], (text_indices << 32 | ends)[order]
        )
        return starts >> 32, starts & _LOW_32_MASK, ends - starts

    for batch in batches:
        for rows in iter_batch_slices(batch["text"]):
            tokens, offsets = shingles(batch["text"][rows], search.shingle_words)
            text_indices, starts, lengths = merge_spans(batch["cuts"][rows], offsets, 0)
            is_retained = np.ones(len(tokens), bool)
            is_retained[concat_ranges(offsets[text_indices] + starts, lengths)] = False

            text_indices, starts, lengths = merge_spans(
                batch["ranges"][rows], offsets, search.width - 1
            )
            positions = concat_ranges(offsets[text_indices] + starts, lengths)
            bounds = lengths_to_offsets(lengths)
            retained = np.flatnonzero(is_retained[positions])
            region_indices = list_parent_indices(bounds)[retained]
            run_bounds = run_offsets(
                change_mask(region_indices, retained - np.arange(len(retained)))
            )
            is_wide_enough = np.diff(run_bounds) >= search.width
            run_starts = run_bounds[:-1][is_wide_enough]
            run_lengths = np.diff(run_bounds)[is_wide_enough]
            fields = [
                (retained[run_starts] - bounds[region_indices[run_starts]]).astype(
                    np.int32
                ),
                run_lengths.astype(np.int32),
            ]
            pieces = pa.StructArray.from_arrays(fields, ["first", "length"])
            uncut = pa.ListArray.from_arrays(
                np.searchsorted(region_indices[run_starts], np.arange(len(bounds))),
                pieces,
            )
            columns = {
                "doc_id": batch["doc_id"][rows].take(text_indices),
                "start": starts,
            }
            excerpts = pa.ListArray.from_arrays(bounds, tokens[positions])
            yield pa.record_batch(columns | {"tokens": excerpts, "uncut": uncut})


def _deduplicate_regions(regions: DataFrame, work_dir: str) -> DataFrame:
    """Deduplicate regions by content, keeping the first document's copy (``is_first``) and any with uncut pieces.

    Identical regions share a ``region`` hash, which is always even so that the low bit can carry a flag.
    """
    with working_folder(regions.sparkSession, "copies") as temp_dir:
        regions = materialize(
            regions.withColumn("region", shiftleft(xxhash64("tokens"), 1)),
            "copies",
            temp_dir,
        )
        first_docs = regions.groupBy("region").agg(F.min("doc_id").alias("first_doc"))
        flagged = regions.join(prepare_for_skew_join(first_docs), "region")
        flagged = flagged.withColumn(
            "is_first", col("doc_id") == col("first_doc")
        ).drop("first_doc")
        return materialize(
            flagged.filter(col("is_first") | (size("uncut") > 0)), "regions", work_dir
        )


def _find_remaining_similar_repeats(
    regions: DataFrame, search: PassageSearchConfig, work_dir: str
) -> DataFrame:
    """Find passages in uncut pieces with a near duplicate, removed or not, in any region of an earlier document.

    A token's *family* is the first document that contains it, and serves as the blocking key. A piece is assigned to
    the families of its probe tokens, and a region to those of the probes it contains. Each therefore has only a few
    families, no matter how many near duplicates it has.
    """
    n_tokens = regions.agg(F.sum(size("tokens"))).first()[0] or 0
    with working_folder(regions.sparkSession, "tokens") as temp_dir:
        postings = shared_postings_of_rows(regions, _token_postings, n_tokens, temp_dir)
        postings = postings.withColumn("region", col("detail").bitwiseAND(-2))
        seen_tokens = postings.filter(
            (col("detail") != col("region")) & (col("first_doc") < col("doc_id"))
        )
        seen_tokens = seen_tokens.groupBy("doc_id", "region")
        seen_tokens = seen_tokens.agg(
            collect_list(struct("key", "n_docs", "first_doc")).alias("known")
        )
        pieces = regions.filter(size("uncut") > 0).join(
            seen_tokens, ["doc_id", "region"]
        )
        pieces = materialize(
            pieces.mapInArrow(partial(_extract_probe_pieces, search), _PIECE_SCHEMA),
            "pieces",
            work_dir,
        )

        probes = pieces.select(explode("probes").alias("key")).distinct()
        region_families = postings.join(prepare_for_skew_join(probes), "key").groupBy(
            "region"
        )
        region_families = materialize(
            region_families.agg(collect_set("first_doc").alias("families")),
            "members",
            work_dir,
        )
    sources = (
        regions.filter("is_first")
        .join(region_families, "region")
        .select("doc_id", "tokens", "families")
    )
    repeats = _compare_in_tiles(
        pieces, materialize(sources, "sources", work_dir), search, work_dir
    )
    return repeats.groupBy("doc_id", "start", "end").agg(
        F.min("source_id").alias("source_id")
    )


def _token_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Emit one posting per token. Its detail is the region hash, with the low bit set for tokens in uncut pieces."""
    for batch in batches:
        starts = lengths_to_offsets(batch["tokens"].value_lengths().to_numpy())[:-1]
        for first, last in pairwise(
            run_offsets(change_mask(starts // TILE_TOKENS)).tolist()
        ):
            chunk = batch[first:last]
            offsets = lengths_to_offsets(chunk["tokens"].value_lengths().to_numpy())
            doc_ids, details = (
                np.repeat(chunk[name].to_numpy(), np.diff(offsets))
                for name in ("doc_id", "region")
            )
            region_indices, (piece_starts, lengths) = _flatten(chunk["uncut"])
            details[concat_ranges(offsets[region_indices] + piece_starts, lengths)] += 1
            yield np.stack([doc_ids, chunk["tokens"].flatten().to_numpy(), details])


def _extract_probe_pieces(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the uncut pieces that may have a source, with their lookup tokens (``probes``) and probe ``families``."""
    for batch in batches:
        records = []
        regions = batch.select(["doc_id", "start", "uncut"]).to_pylist()
        for region, region_tokens, seen_tokens in zip(
            regions, batch["tokens"], batch["known"], strict=True
        ):
            keys, doc_freqs, families = (
                field.to_numpy() for field in seen_tokens.values.flatten()
            )
            order = np.argsort(keys)
            for piece in region["uncut"]:
                tokens = region_tokens.values.slice(
                    piece["first"], piece["length"]
                ).to_numpy()
                entries = order.take(
                    keys.searchsorted(tokens, sorter=order), mode="clip"
                )
                is_probe = _select_probe_tokens(
                    search,
                    tokens,
                    np.where(keys[entries] == tokens, doc_freqs[entries], 1),
                )
                if is_probe.any():
                    entries = np.unique(entries[is_probe])
                    array_fields = {
                        "tokens": tokens,
                        "probes": keys[entries],
                        "families": families[entries],
                    }
                    records.append(
                        {
                            "doc_id": region["doc_id"],
                            "start": region["start"] + piece["first"],
                            **array_fields,
                        }
                    )
        if records:
            yield pa.RecordBatch.from_pylist(records)


def _select_probe_tokens(
    search: PassageSearchConfig, tokens: np.ndarray, doc_freqs: np.ndarray
) -> np.ndarray:
    """Return a mask of the piece's tokens to look up. Every matching source contains at least one of them.

    Tokens are bucketed by log2 document frequency. If the rarest token that a passage shares with its source is in
    a given bucket, most of the passage is in that bucket or a higher one, so tokens outside any such passage can be
    skipped.
    """
    buckets = np.log2(doc_freqs).astype(int)
    is_first_occurrence = _first_occurrence_mask(tokens)
    is_probe = np.zeros(len(tokens), bool)
    for bucket in np.unique(buckets[buckets > 0]):
        in_dense_passage = _dense_passage_mask(
            search, buckets >= bucket, is_first_occurrence
        )
        if not in_dense_passage.any():
            break
        is_probe |= in_dense_passage & (buckets == bucket)
    return is_probe


def _compare_in_tiles(
    pieces: DataFrame, sources: DataFrame, search: PassageSearchConfig, work_dir: str
) -> DataFrame:
    """Hash each family's pieces and sources into parts of about ``TILE_TOKENS``, and compare the parts pairwise."""
    combined = pieces.unionByName(sources, allowMissingColumns=True)
    combined = combined.withColumn("family", explode(array_distinct("families")))
    sides = {"piece": col("start").isNotNull(), "source": col("start").isNull()}
    token_counts = {
        side: F.sum(when(is_side, size("tokens"))) for side, is_side in sides.items()
    }
    part_counts = combined.groupBy("family").agg(
        *(
            ceil(token_counts[side] / TILE_TOKENS).alias(f"{side}_parts")
            for side in sides
        )
    )
    combined = combined.join(materialize(part_counts, "loads", work_dir), "family")
    for side, is_side in sides.items():
        n_parts = col(f"{side}_parts")
        assigned_part = F.array(pmod(xxhash64("doc_id", "tokens"), n_parts))
        all_parts = sequence(lit(0), n_parts - 1)
        combined = combined.withColumn(
            f"{side}_part", explode(when(is_side, assigned_part).otherwise(all_parts))
        )
    tile_keys = ["family", "piece_part", "source_part"]
    tiles = combined.repartition(shuffle_partitions(combined), *tile_keys).groupBy(
        *tile_keys
    )
    return tiles.applyInArrow(
        lambda table: _compare_tile(search, table), _REPEAT_SCHEMA
    )


def _compare_tile(search: PassageSearchConfig, tile: pa.Table) -> pa.Table:
    """Find the repeats in a tile's pieces. A pair that shares several families is compared only in the lowest one."""
    family, records = tile["family"][0].as_py(), []
    pieces = tile.filter(tile["start"].is_valid())
    sources = tile.filter(tile["start"].is_null()).sort_by("doc_id")
    source_ids = sources["doc_id"].to_numpy()
    excerpts = _ExcerptIndex(sources["tokens"].combine_chunks())
    for piece_index, piece in enumerate(pieces.select(["doc_id", "start"]).to_pylist()):
        tokens, probes, families = (
            pieces[name][piece_index].values.to_numpy()
            for name in ("tokens", "probes", "families")
        )
        n_earlier = source_ids.searchsorted(piece["doc_id"])
        batch_size = max(TILE_TOKENS // len(tokens), 1)
        repeats = {}
        for low in range(0, n_earlier, batch_size):
            high = min(low + batch_size, n_earlier)
            is_candidate = excerpts.entries(probes[families == family], low, high).any(
                axis=1
            )
            is_candidate &= ~excerpts.entries(probes[families < family], low, high).any(
                axis=1
            )
            if is_candidate.any():
                is_candidate[is_candidate.copy()] = excerpts.may_repeat(
                    search, tokens, excerpts.entries(tokens, low, high)[is_candidate]
                )
            for source in low + np.flatnonzero(is_candidate):
                for span in _repeated_stretches(search, tokens, excerpts[source]):
                    repeats.setdefault(span, source_ids[source])
        for (first, last), source in repeats.items():
            records.append(
                piece
                | {
                    "start": piece["start"] + first,
                    "end": piece["start"] + last,
                    "source_id": source,
                }
            )
    schema = pa.schema(
        [(name, pa.int64()) for name in ("doc_id", "start", "end", "source_id")]
    )
    return pa.Table.from_pylist(records, schema)


class _ExcerptIndex:
    """Inverted index over excerpts, with one entry per distinct (token, excerpt) pair.

    Each entry stores running counts of first occurrences: ``before`` the token's last position in the excerpt, and
    ``through`` its first position.
    """

    def __init__(self, excerpts: pa.Array) -> None:
        self.tokens = excerpts.flatten().to_numpy()
        self.offsets = lengths_to_offsets(excerpts.value_lengths().to_numpy())
        self.distinct, codes = np.unique(self.tokens, return_inverse=True)
        keys = codes << 32 | list_parent_indices(self.offsets)
        order = np.argsort(keys, kind="stable")
        bounds = run_offsets(change_mask(keys[order]))
        first_positions = order[bounds[:-1]]
        last_positions = order[bounds[1:] - 1]
        prefix_sums = lengths_to_offsets(
            np.bincount(first_positions, minlength=len(keys))
        )
        self.keys = keys[first_positions]
        self.before = prefix_sums[last_positions]
        self.through = prefix_sums[first_positions + 1]

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens[self.offsets[index] : self.offsets[index + 1]]

    def entries(self, tokens: np.ndarray, low: int, high: int) -> np.ndarray:
        """Return one row per excerpt in ``[low, high)`` with each token's 1-based entry index, or 0 if absent."""
        codes = self.distinct.searchsorted(tokens)
        starts, ends = (
            self.keys.searchsorted(codes << 32 | bound) for bound in (low, high)
        )
        lengths = np.where(
            self.distinct.take(codes, mode="clip") == tokens, ends - starts, 0
        )
        entry_indices = concat_ranges(starts, lengths)
        matrix = np.zeros((len(tokens), high - low), np.int64)
        matrix[
            list_parent_indices(lengths_to_offsets(lengths)),
            (self.keys[entry_indices] & _LOW_32_MASK) - low,
        ] = (
            entry_indices + 1
        )
        return matrix.T

    def may_repeat(
        self, search: PassageSearchConfig, tokens: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """For which rows of ``entries`` :func:`_repeated_stretches` can find anything.

        A passage begins and ends with a shared token. Its union with the source has its own fresh, unshared tokens,
        and besides at least the shared ones, and at least the fresh ones that the source has between those two ends.
        """
        is_shared = entries > 0
        threshold = search.threshold

        def can_meet_threshold(
            scores: np.ndarray, before: np.ndarray | int, through: np.ndarray | int
        ) -> np.ndarray:
            cumulative_scores = np.cumsum(scores, axis=1)
            min_start_scores = np.minimum.accumulate(
                np.where(
                    is_shared, cumulative_scores - scores - threshold * before, np.inf
                ),
                axis=1,
            )
            end_scores = np.where(
                is_shared, cumulative_scores - threshold * through, -np.inf
            )[:, search.width - 1 :]
            return (
                end_scores
                >= min_start_scores[:, : end_scores.shape[1]] - _ROUNDING_TOLERANCE
            ).any(axis=1)

        penalties = -threshold * _first_occurrence_mask(tokens)
        is_candidate = can_meet_threshold(
            np.where(is_shared, 1, penalties),
            self.before[entries - 1],
            self.through[entries - 1],
        )
        return (
            is_candidate
            & can_meet_threshold(np.where(is_shared, 1 - threshold, penalties), 0, 0)
            if is_candidate.any()
            else is_candidate
        )


def _locate_passages(
    search: PassageSearchConfig, texts: pa.Array, repeats: pa.Array
) -> pa.Array:
    """Merge each text's repeated token ranges and convert them to code point offsets."""
    word_starts, word_ends, offsets = _word_bounds(texts.cast(pa.string()))
    word_offsets = np.searchsorted(word_starts, offsets)
    text_indices, (starts, ends, source_ids) = _flatten(repeats)
    ends = np.minimum(
        ends + search.shingle_words - 1, np.diff(word_offsets)[text_indices]
    )
    starts = text_indices << 32 | starts
    ends = text_indices << 32 | ends
    order = np.argsort(starts)
    order = order[starts[order] < ends[order]]

    merged_starts, merged_ends = merge_intervals(starts[order], ends[order])
    text_indices = merged_starts >> 32
    fields = {
        "start": word_starts[
            word_offsets[text_indices] + (merged_starts & _LOW_32_MASK)
        ]
        - offsets[text_indices],
        "end": word_ends[word_offsets[text_indices] + (merged_ends & _LOW_32_MASK) - 1]
        - offsets[text_indices],
        "n_words": merged_ends - merged_starts,
        "source_id": np.minimum.reduceat(
            source_ids[order], np.searchsorted(starts[order], merged_starts)
        ),
    }
    passages = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(offsets))), passages
    )


def _word_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word starts, word ends and text offsets within the concatenated code points of all texts."""
    chars, offsets = code_points(texts)
    in_word = (chars != 32) & ((chars < 9) | (chars > 13))
    continues_word = np.zeros(len(chars) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        offsets,
    )


def _flatten(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten lists of structs into each struct's parent list index and one array per field."""
    parent_indices = list_parent_indices(
        lengths_to_offsets(lists.value_lengths().to_numpy())
    )
    return parent_indices, [field.to_numpy() for field in lists.flatten().flatten()]
