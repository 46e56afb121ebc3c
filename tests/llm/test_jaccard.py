"""Tests for the Jaccard similarity join, using a brute-force pairwise comparison as the reference."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fareline.llm import jaccard, queries
from fareline.llm.jaccard import cluster_similar_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    apply_random_edits,
    generate_random_words,
    read_table_rows,
    add_extra_columns,
    split_lowercase_words,
)
from tests.support import in_order, collect_rows


def build_shingle_set(text, width=5):
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_by_brute_force(rows, threshold=Fraction(3, 4), width=5):
    sets = {doc_id: build_shingle_set(text, width) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    component_ids = find_connected_components(sets, edges)
    return in_order(
        (doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id, _ in rows
    )


def generate_near_duplicates(rng):
    """Generate variants of a few base texts with random IDs, many of them near the similarity threshold."""
    texts = []
    for length, n_variants in [
        (6, 6),
        (12, 15),
        (36, 40),
        (70, 90),
        (135, 40),
        (300, 10),
    ]:
        base = generate_random_words(rng, length)
        for _ in range(n_variants):
            words = apply_random_edits(rng, base, rng.randint(0, 1 + length // 25))
            texts.append(
                " ".join(
                    words[
                        : len(words) - rng.choice([0, 0, 1, length // 5, length // 3])
                    ]
                )
            )
    texts += EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("threshold", "width", "class_limits"), [(0.75, 5, (3, 12)), (0.9, 2, (8,))]
)
def test_near_duplicate_clusters_match_brute_force(
    spark, monkeypatch, threshold, width, class_limits
):
    monkeypatch.setattr(jaccard, "_TILE_SHINGLES", 3000)
    rows = generate_near_duplicates(random.Random(width))
    result_df = cluster_similar_documents(
        add_extra_columns(documents(spark, rows), "size", "version"),
        threshold,
        width,
        class_limits,
    )
    assert collect_rows(result_df) == cluster_by_brute_force(
        rows, Fraction(str(threshold)), width
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(3, 4), Fraction(1)])
def test_similar_pairs_share_a_signature_after_size_filtering(threshold):
    rng = random.Random(3)
    sets = []
    for size in (1, 3, 8, 16, 33, 64, 130):
        pool = [rng.getrandbits(63) for _ in range(size * 5 // 4 + 1)]
        sets += [
            set(rng.sample(pool, rng.randint(size * 3 // 4 + 1, len(pool))))
            for _ in range(25)
        ]
    doc_freqs = {
        key: sum(key in shingles for shingles in sets) for key in set().union(*sets)
    }
    postings = [
        (doc_id, key, doc_freqs[key], len(shingles))
        for doc_id, shingles in enumerate(sets)
        for key in shingles
        if doc_freqs[key] > 1
    ]
    table = pa.table(list(np.array(postings).T), ["doc_id", "key", "n_docs", "size"])
    index = {
        row["doc_id"]: row["signatures"]
        for row in jaccard._index_sets(threshold, (18, 21), table).to_pylist()
    }

    def get_eligible_signatures(doc_id, other_id):
        return {
            entry["signature"]
            for entry in index[doc_id]
            if entry["reach"] >= len(sets[other_id])
        }

    for a, b in combinations(range(len(sets)), 2):
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            assert get_eligible_signatures(a, b) & get_eligible_signatures(b, a)


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    words = generate_random_words(random.Random(4), 60_000)
    seven_words = " ".join(words[:7])
    eight_words = " ".join(words[:8])
    long_text = " ".join(words)
    rows = [
        (1, seven_words),
        (2, eight_words),
        (2, eight_words),
        (3, " ".join(words[:5])),
        (None, eight_words),
        (None, None),
    ]
    rows += [
        (4, long_text),
        (5, " ".join(words[:100] + words[:100:-1])),
        (6, " ".join(words[5000:])),
    ]
    rows += [(7, "two texts"), (7, "under one id")]
    assert collect_rows(cluster_similar_documents(documents(spark, rows))) == in_order(
        [(1, 3, 1), (2, 4, 1), (2, 4, 1), (3, 1, 3), (None, 4, None), (None, 0, None)]
        + [(4, 59_996, 4), (5, 59_995, 5), (6, 54_996, 4), (7, 1, 7), (7, 1, 7)]
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_documents(documents(spark, [])).isEmpty()


def test_generated_document_clusters_match_brute_force(spark, generated_dir):
    expected = cluster_by_brute_force(
        [(row["doc_id"], row["text"]) for row in read_table_rows(generated_dir)]
    )
    assert (
        collect_rows(queries.near_duplicate_documents(spark, generated_dir)) == expected
    )


def test_duplicate_ids_keep_the_compared_row_regardless_of_input_order(spark):
    rows = [
        (1, "one text"),
        (1, "another text"),
        (1, None),
        (1, " "),
        (2, "one text"),
        (3, "another text"),
    ]
    rows += [(None, "one text"), (None, "one text")]
    forward_df, reversed_df = (
        jaccard.drop_near_duplicates(
            add_extra_columns(documents(spark, ordered_rows), "row", "rows").coalesce(1)
        )
        for ordered_rows in (rows, rows[::-1])
    )
    deduped_rows = collect_rows(forward_df)
    assert forward_df.columns == [
        "doc_id",
        "text",
        "row",
        "rows",
    ] and deduped_rows == collect_rows(reversed_df)
    assert (
        sorted(text for doc_id, text, *_ in deduped_rows if doc_id)
        == ["another text", "one text"]
        and len(deduped_rows) == 4
    )
