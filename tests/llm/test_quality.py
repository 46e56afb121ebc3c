"""Tests for the quality classifier, including its accuracy on held-out documents."""

import random
import zlib

import numpy as np
import pytest

from fareline.llm import queries
from fareline.llm.network import fit_temperature, fit_network
from fareline.llm.quality import filter_by_quality, score_quality, train_quality_model
from fareline.llm.word_vectors import learn_word_vectors
from fareline.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_words,
    read_table_rows,
    add_extra_columns,
)

LABEL_COLUMNS = "doc_id LONG, quality INT"


def test_meets_minimum_recall_on_held_out_documents(spark, generated_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(generated_dir, "labels")
    }
    result_df = queries.quality_scores(spark, generated_dir)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = result_df.collect()
    assert len(rows) == len(read_table_rows(generated_dir))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in ((1, 0.95), (0, 0.8)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(1500, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_network(points[:1000], labels[:1000])
    assert (
        np.mean((network.probabilities(points[1000:]) >= 0.5) == labels[1000:]) > 0.93
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)


def test_word_vectors_do_not_depend_on_partitioning(spark):
    words = generate_random_words(random.Random(3), 50)
    docs_df = documents(
        spark,
        [
            (doc_id, " ".join(random.Random(doc_id).choices(words, k=30)))
            for doc_id in range(40)
        ],
    )
    vectors = learn_word_vectors(docs_df.coalesce(1))
    assert vectors.any() and np.array_equal(
        vectors, learn_word_vectors(docs_df.repartition(5))
    )


def test_edge_case_texts_and_labels_produce_valid_scores(spark):
    rng = random.Random(4)
    words = generate_random_words(rng, 300)
    clean_texts = [
        " ".join(rng.choices(words, k=rng.randint(30, 90))) for _ in range(60)
    ]
    # Synthetic low-quality text: uppercase words separated by exclamation marks.
    rows = list(
        enumerate(
            clean_texts[:30]
            + ["!! ".join(text.upper().split()) for text in clean_texts[30:]]
        )
    )
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(2, 58)] * 2
    labels += [(0, None), (1, 7), (None, 1), (999, 0), (58, 0), (58, 1)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, clean_texts[0]),
        (201, clean_texts[0] + " JUNK!!" * 400_000),
        (None, "no id"),
    ]
    docs_df = add_extra_columns(documents(spark, rows), "score", "label", "id")
    model = train_quality_model(
        docs_df, create_literal_df(spark, labels, LABEL_COLUMNS), max_training_rows=50
    )

    scored_df = score_quality(docs_df, model)
    scores = collect_by_id(scored_df, "score")
    assert scored_df.columns == docs_df.columns and len(scores) == len(rows)
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[0] == scores[200] > 0.5 > max(scores[59], scores[201])
        and scores[100] == scores[101]
    )
    assert collect_by_id(filter_by_quality(docs_df, model), "score") == {
        doc_id: "extra" for doc_id in scores if scores[doc_id] >= 0.5
    }


def test_falls_back_to_base_rate_when_a_class_is_missing(spark):
    docs_df = documents(spark, [(1, "some text"), (2, "more")])
    empty_df = documents(spark, [])
    positive_only_model = train_quality_model(
        docs_df, create_literal_df(spark, [(1, 1), (2, 1)], LABEL_COLUMNS)
    )
    assert collect_by_id(score_quality(docs_df, positive_only_model), "score") == {
        1: 0.75,
        2: 0.75,
    }
    empty_model = train_quality_model(
        empty_df, create_literal_df(spark, [], LABEL_COLUMNS)
    )
    assert (
        empty_model.base_rate == 0.5 and score_quality(empty_df, empty_model).isEmpty()
    )
