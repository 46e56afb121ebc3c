"""Tests for embedding, vector search and question answering."""

import itertools
import pickle
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from fareline.operators.frames import create_literal_df
from fareline.operators.nearest import find_nearest_neighbours
from fareline.retrieval import expected_sql, queries
from fareline.retrieval.answers import NO_ANSWER
from fareline.retrieval.embedding import EmbeddingModel, embed
from fareline.retrieval.index import VectorIndex
from fareline.retrieval.store import DocumentStore
from fareline.sources.datasets import read_table
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_rows,
    fetch_duckdb_rows,
    make_table_df,
    collect_values,
)


def test_exact_search_matches_expected_sql(spark, data_dir):
    assert_matches_sql(
        queries.retrieve_context(spark, data_dir),
        expected_sql.NEAREST_VECTORS,
        data_dir,
    )


def test_approximate_search_has_high_recall_and_exact_scores(spark, data_dir):
    all_pairs = fetch_duckdb_rows(
        expected_sql.NEAREST_VECTORS.replace("<= 5", "> 0"), data_dir
    )
    ground_truth = {
        (question_id, vec_id): (rank, score)
        for question_id, rank, vec_id, score in all_pairs
    }
    matches = collect_rows(queries.retrieve_context_approx(spark, data_dir))
    assert [row[:2] for row in matches] == [row[:2] for row in all_pairs if row[1] <= 5]
    assert [row[3] for row in matches] == pytest.approx(
        [ground_truth[row[0], row[2]][1] for row in matches]
    )
    assert sum(ground_truth[row[0], row[2]][0] <= 5 for row in matches) >= 0.85 * len(
        matches
    )


def test_persisted_index_is_reusable_and_independent_of_partitioning(
    spark, warehouse, generated_dir
):
    embeddings_df, questions_df = (
        read_table(spark, generated_dir, name)
        for name in ("embeddings", "question_vectors")
    )
    indexes = [
        VectorIndex(warehouse, f"from_{n}", 64).build(embeddings_df.repartition(n))
        for n in (1, 5)
    ]
    assert collect_rows(indexes[0].cells.read()) == collect_rows(
        indexes[1].cells.read()
    )
    exhaustive_df = VectorIndex(warehouse, "from_5", 64).search(
        questions_df, 5, cell_share=1
    )
    assert_matches_sql(exhaustive_df, expected_sql.NEAREST_VECTORS, generated_dir)


def test_cogrouped_search_matches_broadcast_search(spark, warehouse):
    vectors = np.random.default_rng(3).normal(size=(460, 8)).tolist()
    # A third of the vectors and of the questions are duplicates, which skews one cell.
    embeddings_df = create_literal_df(
        spark,
        enumerate(vectors[60:] + [vectors[0]] * 200),
        "vec_id INT, embedding ARRAY<DOUBLE>",
    )
    question_vectors = [*vectors[:60], *[vectors[0]] * 30, None, [0.0] * 8]
    questions_df = create_literal_df(
        spark, enumerate(question_vectors), "question_id INT, embedding ARRAY<DOUBLE>"
    )
    index = VectorIndex(warehouse, "crowded", 8).build(embeddings_df)

    cogrouped_df = index.search(questions_df, 3, cell_share=0.1, matrix_bytes=2048)
    assert "CoGroups" in get_physical_plan(cogrouped_df)
    assert collect_rows(cogrouped_df) == collect_rows(
        index.search(questions_df, 3, cell_share=0.1)
    )
    exhaustive_df = index.search(questions_df, 3, cell_share=1, matrix_bytes=2048)
    assert collect_rows(exhaustive_df) == collect_rows(
        find_nearest_neighbours(questions_df, embeddings_df, 3, 8)
    )
    assert "In(cell" in get_physical_plan(
        index.search(questions_df.filter("question_id = 1"), 3, cell_share=0.1)
    )


def test_texts_with_alphanumeric_characters_get_unit_vectors(spark, data_dir):
    vectors = dict(collect_rows(queries.embed_documents(spark, data_dir)))
    embeddable_docs = fetch_duckdb_rows(
        r"SELECT doc_id, text FROM documents WHERE regexp_matches(text, '[\p{L}\p{Nd}]')",
        data_dir,
    )
    assert list(vectors) == [doc_id for doc_id, _ in embeddable_docs]
    vectors_by_text = {}
    for doc_id, text in embeddable_docs:
        assert np.linalg.norm(vectors[doc_id]) == pytest.approx(1)
        assert vectors_by_text.setdefault(text, vectors[doc_id]) == vectors[doc_id]


def embed_texts(spark, texts):
    embeddings_df = embed(
        make_table_df(
            spark, "documents", [{"doc_id": n, "text": t} for n, t in enumerate(texts)]
        ),
        "doc_id",
    )
    assert not any(
        keyword in get_physical_plan(embeddings_df) for keyword in ("Python", "Arrow")
    )
    return np.array([vector for _, vector in collect_rows(embeddings_df)])


def test_embeddings_use_full_text_and_are_similar_for_near_duplicates(spark):
    words = [f"word{number}" for number in range(20_000)]
    texts = [words, words[:-1], words[:18_000], ["other" + word for word in words]]
    vectors = embed_texts(spark, [" ".join(text) for text in texts])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors[1:] @ unit_vectors[0]
    assert 1 - 1e-6 > similarities[0] > similarities[1] > 0.9
    assert abs(similarities[2]) < 0.15


def test_short_texts_have_nonzero_embeddings(spark):
    texts = [" ".join(words) for words in itertools.product("abcdefgh", repeat=3)]
    assert embed_texts(spark, texts).any(axis=1).all()


def test_embedding_does_not_require_library_on_executors(tmp_path):
    task = EmbeddingModel(lambda: lambda texts: [[0, 2]], 2).embed_batches, [
        pa.record_batch({"text": ["a b"]})
    ]
    script = "import pickle, sys; run, rows = pickle.load(sys.stdin.buffer); "
    script += "pickle.dump([*run(rows)], sys.stdout.buffer)"
    process = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=cloudpickle.dumps(task),
        capture_output=True,
        cwd=tmp_path,
    )
    assert pickle.loads(process.stdout)[0].to_pylist() == [{"embedding": [0, 1]}]


def test_search_returns_matches_for_questions_without_words(spark, warehouse):
    store = DocumentStore(warehouse)
    store.replace(
        make_table_df(
            spark,
            "documents",
            [{"doc_id": doc_id, "text": f"text {doc_id}"} for doc_id in range(7)],
        )
    )
    questions_df = make_table_df(
        spark,
        "benchmark",
        [{"item_id": n, "text": t} for n, t in enumerate(("???", "", None))],
    )
    assert (
        collect_values(store.search(questions_df, 5), "item_id")
        == [0] * 5 + [1] * 5 + [2] * 5
    )


def test_cell_count_scales_with_vector_count(spark, warehouse):
    embeddings_df = spark.range(90_000).selectExpr(
        "id AS vec_id", f"array({', '.join(f'randn({n}00)' for n in range(4))})"
    )
    index = VectorIndex(warehouse, "large", 4).build(
        embeddings_df.toDF("vec_id", "embedding")
    )
    assert index.cells.read().count() > 1150


def test_retrieves_documents_containing_question_text(spark, generated_dir):
    verbatim_sql = "SELECT item_id, doc_id FROM benchmark b JOIN documents d ON contains(d.text, b.text)"
    expected_pairs = fetch_duckdb_rows(verbatim_sql, generated_dir)
    matches = collect_rows(
        queries.retrieve_documents_for_questions(spark, generated_dir),
        "item_id",
        "doc_id",
    )
    assert len(matches) == 5 * read_table(spark, generated_dir, "benchmark").count()
    matched_ids = {item_id for item_id, _ in set(expected_pairs) & set(matches)}
    assert len(matched_ids) >= 0.9 * len({item_id for item_id, _ in expected_pairs}) > 0


def test_custom_model_overwrites_existing_embeddings(spark, warehouse):
    def replace_documents(encode, *texts):
        documents_df = make_table_df(
            spark, "documents", [{"doc_id": len(text), "text": text} for text in texts]
        )
        return DocumentStore(warehouse, EmbeddingModel(lambda: encode, 2)).replace(
            documents_df
        )

    replace_documents(lambda texts: [[1, 1]] * len(texts), "a", "bb")
    assert collect_rows(
        replace_documents(lambda texts: [[len(text), 0] for text in texts], "ccc")
    ) == [(3, [1.0, 0.0])]
    with pytest.raises(PythonException, match="zero or not finite"):
        replace_documents(lambda texts: [[0, 0]] * len(texts), "a")


def test_answers_cite_sources_or_fall_back_to_no_answer(spark, odd_dir):
    answers = collect_rows(
        queries.answer_questions_with_context(spark, odd_dir),
        "item_id",
        "answer",
        "source_doc_ids",
    )
    assert answers == [
        (0, 'Document 3 says: "Lost property is kept for ninety days."', [3]),
        (1, 'Document 4 says: "出租车在机场排队。"', [4]),
        *((item_id, NO_ANSWER, []) for item_id in (2, 3, 4)),
    ]


def test_every_question_is_answered_from_its_retrieved_documents(spark, generated_dir):
    answers_df = queries.answer_questions_with_context(spark, generated_dir)
    retrieved_pairs = set(
        collect_rows(
            queries.retrieve_documents_for_questions(spark, generated_dir),
            "item_id",
            "doc_id",
        )
    )
    assert collect_values(answers_df, "item_id") == collect_values(
        read_table(spark, generated_dir, "benchmark"), "item_id"
    )
    assert (
        set()
        < set(collect_rows(answers_df.selectExpr("item_id", "explode(source_doc_ids)")))
        <= retrieved_pairs
    )


def test_custom_answer_generator_receives_passages_and_question(spark, odd_dir):
    answers_df = queries.answer_questions_with_context(
        spark, odd_dir, lambda prompts: [text.upper() for text in prompts]
    )
    answer = answers_df.filter("item_id = 0").first().answer
    assert "KEPT FOR NINETY DAYS" in answer
    assert answer.endswith("HOW LONG IS LOST PROPERTY KEPT?")
