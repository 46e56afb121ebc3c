"""Tests for each stage of the corpus pipeline, using a corpus with known data quality issues."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fareline.llm.queries import WORD_VOCABULARY, resolve_tokenizer_path
from fareline.llm.steps import materialize
from fareline.operators.frames import create_literal_df
from fareline.sources.datasets import table_path
from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    apply_random_edits,
    generate_random_words,
    add_extra_columns,
)
from tests.support import collect_values


def write_data_folder(spark, data_dir, doc_rows, label_rows):
    create_literal_df(spark, doc_rows, DOCUMENT_COLUMNS).write.parquet(
        table_path(str(data_dir), "documents")
    )
    create_literal_df(spark, label_rows, "doc_id LONG, quality INT").write.parquet(
        table_path(str(data_dir), "labels")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    words = generate_random_words(rng, 500)
    texts = {
        doc_id: " ".join(rng.choices(words, k=rng.randint(80, 150)))
        for doc_id in range(240)
    }
    # The low-quality texts and the password are synthetic test data.
    texts |= {
        doc_id: "!! ".join(texts[doc_id].upper().split()) for doc_id in range(200, 240)
    }
    texts |= {
        300: texts[1],
        301: " ".join(apply_random_edits(rng, texts[2].split(), 1)),
        302: None,
        303: "",
    }
    texts[0] += " password=0a1b2c3d4e5f6a7b"
    rows = [
        (doc_id, text, None, "big" if doc_id % 5 else None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    rows += [rows[3], (None, " ".join(rng.choices(words, k=100)), None, "big", None)]
    data_dir = write_data_folder(
        spark, tmp_path, rows, [(doc_id, int(doc_id < 200)) for doc_id in range(240)]
    )

    docs_df = add_extra_columns(
        spark.read.parquet(table_path(data_dir, "documents")),
        "row",
        "secrets",
        "slot",
        "component_id",
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        stage_outputs.append(docs_df.collect())
    filtered, deduped, redacted, mixed, encoded = stage_outputs

    id_counts = [Counter(row.doc_id for row in rows) for rows in stage_outputs]
    assert set(id_counts[0]) - {302, 303} == {*range(200), 300, 301, None}
    assert (
        id_counts[0] - id_counts[1] == Counter([3, 300, 301])
        and id_counts[1] == id_counts[2]
        and id_counts[3] == id_counts[4]
    )
    assert set(deduped) <= set(filtered) and set(mixed) <= set(redacted)
    (changed_row,) = set(redacted) - set(deduped)
    assert changed_row.text.endswith(" [ASSIGN]") and changed_row.n_chars == len(
        changed_row.text
    )
    source_counts = Counter(row.source for row in mixed)
    assert source_counts[None] == 40 and 76 <= source_counts["big"] <= 92
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY))
    assert {row.doc_id: row.token_ids for row in encoded} == {
        row.doc_id: reference_tokenizer.encode(row.text).ids for row in mixed
    }


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    long_text = " ".join(generate_random_words(random.Random(2), 50_000))
    rows = [
        (1, None, None, None, None),
        (2, "", "en", None, 0),
        (3, long_text, "en", None, len(long_text)),
    ]
    rows += [(None, "no id", None, None, 5), *[(4, "twice", "en", None, 5)] * 2]
    data_dir = write_data_folder(spark, tmp_path, rows, [(1, None)])
    result_df = stage(
        spark,
        add_extra_columns(
            spark.read.parquet(table_path(data_dir, "documents")), "tokens", "rows"
        ),
        data_dir,
    )
    assert collect_values(result_df, "doc_id") == [
        1,
        2,
        3,
        *[4] * (1 if name == "ngram_jaccard_join" else 2),
        None,
    ]
    if "text" in result_df.columns:
        assert {tuple(row) for row in result_df.collect()} == {
            (*row, "extra", "extra") for row in rows
        }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, [], [])
    ).isEmpty()


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    calls = []

    def drop_first(spark, docs, sf_dir):
        calls.append("drop")
        return docs.filter("doc_id > 1")

    def fail_once(spark, docs, sf_dir):
        calls.append("copy")
        return (
            docs.filter("assert_true(doc_id < 3) IS NULL")
            if calls.count("copy") == 1
            else docs
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("drop", drop_first), ("copy", fail_once)]
    )
    rows = [(doc_id, "text", "en", "web", 4) for doc_id in (1, 2, 3)]
    work_dir = str(tmp_path / "work dir")
    data_dir = write_data_folder(spark, tmp_path / "first", rows, [])
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run_resumable(spark, data_dir, work_dir)
    for _ in range(2):
        assert collect_values(
            corpus_pipeline.run_resumable(spark, data_dir, work_dir), "doc_id"
        ) == [2, 3]
        assert calls == ["drop", "copy", "copy"]
    other_data_dir = write_data_folder(spark, tmp_path / "second", rows[:2], [])
    assert collect_values(
        corpus_pipeline.run_resumable(spark, other_data_dir, work_dir), "doc_id"
    ) == [2]
