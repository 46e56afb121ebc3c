"""Tests for document fingerprints, using syncmers selected in plain Python from the same hashes as the reference."""

import random

from pyspark.sql.functions import xxhash64

from fareline.llm import queries
from fareline.llm.syncmers import add_fingerprints
from fareline.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_words,
    sha256,
    read_table_rows,
    add_extra_columns,
)
from tests.support import in_order, get_physical_plan, collect_rows


def generate_expected_edits(rows):
    rows = sorted(
        ((doc_id, text or "") for doc_id, text in rows),
        key=lambda row: (row[0] is None, -(row[0] or 0), row[1]),
    )
    for (doc_id, text), (_, next_text) in zip(rows, rows[1:] + rows[:1], strict=True):
        edit_length = len(text) // 3
        yield doc_id, len(text), sha256(
            text[: len(text) - edit_length] + next_text[:edit_length]
        )


def run_fingerprint_similarity(spark, data_dir, rows):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    return queries.fingerprint_similarity(spark, str(data_dir))


def test_anchors_match_closed_syncmers_regardless_of_passage_offset(spark):
    rng = random.Random(1)
    words = generate_random_words(rng, 400)
    bigrams_df = create_literal_df(
        spark,
        zip(range(399), words, words[1:], strict=False),
        "doc_id INT, a STRING, b STRING",
    )
    bigram_hashes = collect_by_id(
        bigrams_df.withColumn("hash", xxhash64("a", "b")), "hash"
    )
    expected = [
        i
        for i in range(393)
        if min(range(i, i + 7), key=bigram_hashes.get) in (i, i + 6)
    ]

    shifted_text = (
        " ".join(generate_random_words(rng, 37)) + "\n" + "  ".join(words) + " more"
    )
    docs_df = add_extra_columns(
        documents(spark, [(1, " ".join(words)), (2, shifted_text)]),
        "anchors",
        "position",
    )
    anchors = collect_by_id(add_fingerprints(docs_df), "anchors")
    assert [anchor["position"] for anchor in anchors[1]] == expected
    assert max(b - a for a, b in zip(expected, expected[1:], strict=False)) <= 6
    assert all(
        {"position": anchor["position"] + 37, "hash": anchor["hash"]} in anchors[2]
        for anchor in anchors[1]
    )


def test_edge_case_rows_are_spliced_with_next_document(spark, tmp_path):
    long_text = " ".join(generate_random_words(random.Random(2), 60_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**63), long_text),
        (2**63 - 1, "echo " * 5000),
        (50, "b"),
        (50, "a"),
        (None, "no id"),
    ]
    rows += [(60, "the same short text"), (61, "the same short text")]
    results = run_fingerprint_similarity(spark, tmp_path, rows).collect()
    assert in_order(row[:3] for row in results) == in_order(
        generate_expected_edits(rows)
    )
    results = {row.doc_id: row for row in results}
    assert all(
        0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        for row in results.values()
    )
    assert (
        results[0].fingerprint == results[1].fingerprint == ""
        and results[1].near_next == results[1].near_edited == 1
    )
    assert (
        results[60].fingerprint == results[61].fingerprint != ""
        and results[61].near_next == 1
    )
    assert 0.6 < results[-(2**63)].near_edited < 0.7


def test_detects_similarity_across_character_and_word_tokenization(spark, tmp_path):
    words = generate_random_words(random.Random(3), 60)
    rows = [
        (4, " ".join(words[:24])),
        (3, " ".join(words[:23])),
        (2, " ".join("abcdefghijklmnopqrstuvwxyz" * 3)),
    ]
    rows += [(6, " ".join(words)), (5, " ".join(words[:23]))]
    results = {
        row.doc_id: row
        for row in run_fingerprint_similarity(spark, tmp_path, rows).collect()
    }
    assert results[4].near_next == results[5].near_next > 0.85
    assert results[3].near_edited > 0.4 and results[3].near_next == 0
    assert 0.25 < results[6].near_next < 0.5


def test_single_document_pairs_with_itself_and_empty_input_returns_no_rows(
    spark, tmp_path
):
    assert collect_rows(
        run_fingerprint_similarity(spark, tmp_path / "one", [(1, "abcdef")]),
        "edited_sha256",
    ) == [(sha256("abcdab"),)]
    assert run_fingerprint_similarity(spark, tmp_path / "none", []).isEmpty()


def test_generated_documents_are_more_similar_to_edited_copy_than_to_next_document(
    spark, generated_dir
):
    result_df = queries.fingerprint_similarity(spark, generated_dir)
    plan = get_physical_plan(result_df, "simple")
    assert plan.count("Exchange") == 1 and "Python" not in plan
    results = result_df.collect()
    expected = generate_expected_edits(
        (row["doc_id"], row["text"]) for row in read_table_rows(generated_dir)
    )
    assert in_order(row[:3] for row in results) == in_order(expected)
    assert sum(row.near_edited > row.near_next + 0.2 for row in results) > 0.95 * len(
        results
    )
