"""End-to-end tests for the corpus CLI commands. The email address and password are fake test data."""

import random

import pytest
from pyspark.errors import AnalysisException

from fareline.llm.cli import main
from fareline.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from fareline.operators.frames import create_literal_df
from tests.llm.corpus import collect_by_id, documents, generate_random_words


@pytest.fixture
def apply(spark, tmp_path):
    def run_pipeline(df, *commands):
        df.write.parquet(f"{tmp_path}/0")
        for step, (command, *arguments) in enumerate(commands):
            assert (
                main(
                    [
                        command,
                        f"{tmp_path}/{step}",
                        f"{tmp_path}/{step + 1}",
                        *arguments,
                    ],
                    spark,
                )
                == 0
            )
        return spark.read.parquet(f"{tmp_path}/{len(commands)}")

    return run_pipeline


def test_commands_can_be_chained(spark, tmp_path, apply):
    rows = [
        (1, "mail a@b.example", "web"),
        (2, "password=abcdefgh", "web"),
        (3, "MAIL a@b.example", "web"),
    ]
    create_literal_df(spark, [(1, 1)], "doc_id LONG, quality INT").write.parquet(
        f"{tmp_path}/labels"
    )
    vocabulary_path = resolve_tokenizer_path("byte_bpe_50k.json")
    result = apply(
        create_literal_df(
            spark,
            [*rows, (4, "unwanted", "spam")],
            "doc_id LONG, text STRING, source STRING",
        ),
        ["keep-good", f"{tmp_path}/labels"],
        ["drop-copies"],
        ["redact-secrets"],
        ["redact-personal-data"],
        ["fingerprint"],
        ["mix", "--parts", '{"web": 1}'],
        ["count-tokens", resolve_tokenizer_path(PIECE_MODEL)],
        ["encode", vocabulary_path],
        ["decode", vocabulary_path],
    )
    assert collect_by_id(result, "decoded") == {1: "mail [EMAIL]", 2: "[ASSIGN]"}
    assert all(row.n_tokens and row.anchors for row in result.collect())
    with pytest.raises(AnalysisException, match="already exists"):
        main(["fingerprint", f"{tmp_path}/0", f"{tmp_path}/1"], spark)


def test_cut_passages_respects_min_words(spark, apply):
    passage = " ".join(generate_random_words(random.Random(1), 20))
    result = apply(
        documents(spark, [(1, passage), (2, f"quoted: {passage}")]),
        ["cut-passages", "--min-words", "20"],
    )
    assert collect_by_id(result, "text") == {1: passage, 2: "quoted: "}


def test_group_vectors_respects_min_cosine(spark, apply):
    df = create_literal_df(
        spark,
        [(1, [1, 0], 0), (2, [1, 1], 0)],
        "vec_id LONG, embedding ARRAY<FLOAT>, label INT",
    )
    assert collect_by_id(
        apply(df, ["group-vectors", "--min-cosine", "0.7"]), "kept", "vec_id"
    ) == {1: True, 2: False}
