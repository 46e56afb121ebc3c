"""Tests for passage deduplication, using Cartesian trees, injected duplicates and an exhaustive 50-gram search."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fareline.llm import queries
from fareline.llm.passages import (
    PassageSearchConfig,
    _compare_tile,
    _repeated_stretches,
    compact_windows,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_random_words,
    read_table_rows,
    add_extra_columns,
    split_lowercase_words,
)
from tests.support import in_order, collect_rows


def find_docs_sharing_ngrams(rows, ngram_size):
    inverted_index = defaultdict(set)
    for doc_id, text in rows:
        words = split_lowercase_words(text)
        for i in range(len(words) - ngram_size + 1):
            inverted_index[hash(tuple(words[i : i + ngram_size]))].add(doc_id)
    return [doc_ids for doc_ids in inverted_index.values() if len(doc_ids) > 1]


def get_text_outside_passages(rows, passages):
    for doc_id, text in rows:
        bounds = [
            0,
            *(
                passage[field]
                for passage in passages[doc_id]
                for field in ("start", "end")
            ),
            len(text),
        ]
        yield from (
            (doc_id, text[start:end])
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )


def replace_words(words, *positions):
    # The edits are synthetic test data.
    return [
        f"{word}-changed" if i in positions else word for i, word in enumerate(words)
    ]


@pytest.mark.parametrize("n_values", [2, 12, 10_000])
@pytest.mark.parametrize("width", [1, 7])
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(n_values, width):
    values = np.random.default_rng(width).integers(n_values, size=400).astype(np.uint32)
    offsets = np.array([0, 0, 3, 150, 157, 400])

    def iter_tree_nodes(start, end):
        if end - start >= width:
            root = start + int(values[start:end].argmin())
            yield from [
                (start, root, end),
                *iter_tree_nodes(start, root),
                *iter_tree_nodes(root + 1, end),
            ]

    expected = [
        node
        for start, end in zip(offsets, offsets[1:], strict=False)
        for node in iter_tree_nodes(start, end)
    ]
    assert sorted(map(tuple, compact_windows(values, offsets, width).T)) == sorted(
        expected
    )


def test_duplicate_passages_are_removed_from_all_but_the_first_document(spark):
    rng = random.Random(1)

    def make_text(n_words):
        return " ".join(generate_random_words(rng, n_words))

    min_passage = make_text(50)
    short_passage = make_text(49)
    intra_doc_repeat = make_text(60)
    long_passage = make_text(200)
    prefix = make_text(30)
    suffix = make_text(30)
    edited_words = long_passage.split()
    edited_words[60], edited_words[130:130] = "other", ["inserted"]
    huge_text = make_text(70_000)
    rows = [
        (1, f"{make_text(20)} {min_passage} {make_text(20)} {short_passage}"),
        (2, f"é😀 {prefix}\n{min_passage.upper()}  {suffix}"),
        (3, f"{make_text(10)} {short_passage} {make_text(10)}"),
        (4, f"{intra_doc_repeat} {make_text(5)} {intra_doc_repeat}"),
        (5, f"{make_text(80)} {long_passage}"),
        (6, f"{' '.join(edited_words)} {prefix}"),
        (7, f"{huge_text} {min_passage}"),
        (8, "echo " * 3000),
        (9, "echo " * 3000),
        (9, "echo " * 3000),
        (None, min_passage),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    deduped_texts = {
        2: f"é😀 {prefix}\n  {suffix}",
        6: f" {prefix}",
        7: f"{huge_text} ",
        9: " ",
    }
    result_df = remove_repeated_passages(
        add_extra_columns(documents(spark, rows), "start", "passages", "repeats")
    )
    assert collect_rows(result_df, "doc_id", "text", "is_source") == in_order(
        (doc_id, deduped_texts.get(doc_id, text), doc_id in (1, 5, 8))
        for doc_id, text in rows
    )
    start = len(f"é😀 {prefix}\n")
    assert collect_by_id(result_df, "passages")[2] == [
        {"start": start, "end": start + len(min_passage), "n_words": 50, "source_id": 1}
    ]


def test_no_duplicate_ngrams_remain_when_earlier_document_is_a_partial_match(spark):
    rng = random.Random(2)
    rows = []
    for group_id in range(40):
        passage = generate_random_words(rng, rng.randint(20, 40))
        variants = [
            apply_random_edits(rng, passage, 2),
            apply_random_edits(rng, passage, 1),
            passage,
            passage,
        ]
        for variant_idx, words in enumerate(variants):
            rows.append(
                (
                    variant_idx * 100 + group_id,
                    " ".join(
                        generate_random_words(rng, 9)
                        + words
                        + generate_random_words(rng, 9)
                    ),
                )
            )
    config = PassageSearchConfig(min_words=20, threshold=0.9, hashes=2, min_votes=2)
    passages = collect_by_id(
        remove_repeated_passages(documents(spark, rows), config), "passages"
    )
    assert find_docs_sharing_ngrams(get_text_outside_passages(rows, passages), 20) == []
    assert not any(passages[group_id] for group_id in range(40))


def test_removes_similar_passage_adjacent_to_heavily_edited_text(spark):
    rng = random.Random(3)
    rows = []
    for group_id in range(20):
        words = generate_random_words(rng, 290)
        rows += [
            (group_id, " ".join(words)),
            (100 + group_id, " ".join(replace_words(words, 45, *range(90, 290, 20)))),
        ]
    passages = collect_by_id(
        remove_repeated_passages(documents(spark, rows)), "passages"
    )
    assert all(
        70 <= sum(passage["n_words"] for passage in passages[100 + group_id]) < 250
        for group_id in range(20)
    )
    assert not any(passages[group_id] for group_id in range(20))


def test_finds_near_duplicates_when_first_document_is_a_partial_match(spark):
    rng = random.Random(4)
    rows, expected = [], set()
    for group_id in range(60):
        passage = generate_random_words(rng, 60)
        variants = [replace_words(passage, 20), passage, replace_words(passage, 40)]
        for _ in range(5):
            variants.append(replace_words(rng.choice(variants), rng.randrange(10, 50)))
        shingle_sets = [
            {tuple(words[i : i + 5]) for i in range(56)} for words in variants
        ]
        for variant_idx, (words, shingles) in enumerate(
            zip(variants, shingle_sets, strict=True)
        ):
            rows.append(
                (
                    variant_idx * 100 + group_id,
                    " ".join(
                        generate_random_words(rng, 9)
                        + words
                        + generate_random_words(rng, 9)
                    ),
                )
            )
            if any(
                len(shingles & other) >= 0.75 * len(shingles | other)
                for other in shingle_sets[:variant_idx]
            ):
                expected.add(variant_idx * 100 + group_id)
    passages = collect_by_id(
        remove_repeated_passages(documents(spark, rows)), "passages"
    )
    modified_ids = {doc_id for doc_id, spans in passages.items() if spans}
    assert modified_ids <= expected
    assert len(modified_ids) >= 0.97 * len(expected)


def make_tile(excerpts):
    """Build a tile in which each token list is both a source row and a query row that probes all its tokens."""
    source_rows = [
        {"family": 0, "doc_id": doc_id, "tokens": tokens}
        for doc_id, tokens in enumerate(excerpts)
    ]
    query_rows = [
        row
        | {"start": 0, "probes": row["tokens"], "families": [0] * len(row["tokens"])}
        for row in source_rows
    ]
    return pa.Table.from_pylist(query_rows + source_rows)


@pytest.mark.parametrize("n_values", [6, 40, 5000])
def test_tile_comparison_matches_brute_force(n_values):
    rng = random.Random(n_values)
    config = PassageSearchConfig(min_words=16)
    values = [rng.getrandbits(63) for _ in range(n_values)]
    excerpts = [rng.choices(values, k=40)]
    expected = {}
    for doc_id in range(1, 70):
        tokens = list(rng.choice(excerpts))
        for i in rng.choices(range(len(tokens)), k=6):
            tokens[i : i + rng.randrange(4)] = [rng.choice(values)] * rng.randrange(5)
        rotation = rng.choice([0, 0, 9])
        excerpts.append(tokens[rotation:] + tokens[:rotation])
        for source_id in range(doc_id):
            for span in _repeated_stretches(
                config, np.array(excerpts[doc_id]), np.array(excerpts[source_id])
            ):
                expected.setdefault((doc_id, *span), source_id)
    actual = [
        tuple(row.values())
        for row in _compare_tile(config, make_tile(excerpts)).to_pylist()
    ]
    assert (
        sorted(actual)
        == sorted((*location, source_id) for location, source_id in expected.items())
        != []
    )


def test_near_misses_are_pruned_before_pairwise_verification(monkeypatch):
    rng, verification_calls = random.Random(5), []
    base = [rng.getrandbits(63) for _ in range(120)]
    variants = [
        [rng.getrandbits(63) if i % 5 == 0 else token for i, token in enumerate(base)]
        for _ in range(200)
    ]
    monkeypatch.setattr(
        "fareline.llm.passages._repeated_stretches",
        lambda *args: verification_calls.append(args) or [],
    )
    _compare_tile(PassageSearchConfig(), make_tile([*variants, variants[0]]))
    assert len(verification_calls) == 1


def test_removed_passages_do_not_depend_on_tile_size(spark, monkeypatch):
    rng = random.Random(6)
    words = generate_random_words(rng, 90)
    docs_df = documents(
        spark,
        [
            (doc_id, " ".join(replace_words(words, *rng.sample(range(90), 4))))
            for doc_id in range(80)
        ],
    )
    baseline = collect_by_id(remove_repeated_passages(docs_df), "passages")
    monkeypatch.setattr("fareline.llm.passages.TILE_TOKENS", 200)
    assert collect_by_id(remove_repeated_passages(docs_df), "passages") == baseline


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_deduplicates_generated_documents_without_false_positives(spark, generated_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(generated_dir)]
    results = queries.repeated_passages(spark, generated_dir).toArrow().to_pylist()
    modified_ids = {row["doc_id"] for row in results if row["n_removed_words"]}
    assert len(results) == len(rows)
    assert (
        modified_ids
        >= {
            doc_id
            for doc_ids in find_docs_sharing_ngrams(rows, 50)
            for doc_id in doc_ids - {min(doc_ids)}
        }
        != set()
    )
    assert {row["doc_id"] for row in results if row["has_repeats"]} <= set().union(
        *find_docs_sharing_ngrams(rows, 20)
    )
    assert (
        find_docs_sharing_ngrams(
            get_text_outside_passages(
                rows, {row["doc_id"]: row["passages"] for row in results}
            ),
            50,
        )
        == []
    )
