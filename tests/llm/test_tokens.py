"""Tests for token counting, encoding and decoding, using SentencePiece and Hugging Face Tokenizers as references."""

import json
import random
import string
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fareline.llm import bpe, queries, token_counts
from fareline.llm.queries import PIECE_MODEL, WORD_VOCABULARY, resolve_tokenizer_path
from fareline.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    sha256,
    read_table_rows,
    add_extra_columns,
)
from tests.support import in_order, collect_rows

BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def awkward_texts():
    rng = random.Random(1)
    fragments = [
        *"aaeé's  \n\t\r.,!1İßÿЯё▁\u00a0\u2028\u0301\x1c\x00",
        "'ll",
        "the",
        "    ",
    ]
    fragments += ["<|endoftext|>", "<|", "語", "😀"]
    unicode_chars = [chr(code_point) for code_point in range(0x3100)]
    unicode_chars += [chr(rng.randrange(0xE000, sys.maxunicode)) for _ in range(500)]
    return [
        *(text or "" for text in EDGE_CASE_TEXTS),
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)),
        *(
            f"a{character} {character}{character}b {character}."
            for character in unicode_chars
        ),
        *(
            "".join(rng.choices(alphabet, k=20_000))
            for alphabet in ("ab", "aaaaah", "-=", string.ascii_lowercase)
        ),
        *(
            unit * count
            for unit in ("a", " ", "ha", "!")
            for count in (2, 3, 17, 33, 65, 100, 20_001)
        ),
    ]


def test_token_counts_match_sentencepiece(awkward_texts, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 1000)
    expected = [
        len(ids)
        for ids in SentencePieceProcessor(resolve_tokenizer_path(PIECE_MODEL)).encode(
            awkward_texts
        )
    ]
    counter = token_counts.TokenCounter(resolve_tokenizer_path(PIECE_MODEL))
    for start in (0, 3):
        assert (
            counter.counts(pa.array(awkward_texts)[start:]).to_pylist()
            == expected[start:]
        )


@pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY_FILE])
def test_token_ids_and_decoded_texts_match_huggingface_tokenizers(awkward_texts, name):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    results = (
        bpe.Vocabulary(resolve_tokenizer_path(name))
        .round_trip(pa.array(awkward_texts))
        .to_pylist()
    )
    for text, actual in zip(awkward_texts, results, strict=True):
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert actual == {
            "ids": ids,
            "decoded": reference_tokenizer.decode(ids, skip_special_tokens=False),
        }, ascii(text[:80])


@pytest.mark.parametrize("memory", [0, 20_000, bpe.REMEMBERED_BYTES])
def test_token_ids_do_not_depend_on_cache_state(awkward_texts, monkeypatch, memory):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", memory)
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY))
    vocabulary = bpe.Vocabulary(resolve_tokenizer_path(WORD_VOCABULARY))
    for start, end in ((0, 2), (0, 200), (0, 200), (0, 0), (100, 700), (0, 300)):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in awkward_texts[start:end]
        ]
        assert (
            vocabulary.encode(
                pa.array(awkward_texts[start:end], pa.string())
            ).to_pylist()
            == expected
        )


def test_byte_level_bpe_round_trip_is_lossless(spark):
    vocabulary = bpe.Vocabulary(resolve_tokenizer_path(BYTE_VOCABULARY_FILE))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "long text " * 300_000),
        (51, "twice"),
        (51, "twice"),
    ]
    docs_df = add_extra_columns(documents(spark, rows), "ids", "decoded")
    result_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert result_df.columns == docs_df.columns
    assert collect_rows(result_df, "doc_id", "decoded") == in_order(
        (doc_id, text or "") for doc_id, text in rows
    )
    edge_case_rows = [(1, None), (2, []), (3, [64, None, -1, 10**6, 65]), (4, [127])]
    edge_case_df = create_literal_df(
        spark, edge_case_rows, "doc_id INT, ids ARRAY<INT>"
    )
    assert collect_by_id(bpe.decode(edge_case_df, vocabulary), "decoded") == {
        1: "",
        2: "",
        3: "ab",
        4: "\ufffd",
    }
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()


def test_counts_tokens_independently_for_each_edge_case_row(spark):
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    rows = [(1, None), (2, ""), (3, "the"), (3, "the"), (None, "the " * 700_000)]
    result_df = token_counts.count_tokens(
        add_extra_columns(documents(spark, rows), "n_tokens"), model_path
    )
    assert collect_rows(result_df.drop("text")) == [
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (None, 700_001),
    ]
    assert token_counts.count_tokens(documents(spark, []), model_path).isEmpty()


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(Path(resolve_tokenizer_path(BYTE_VOCABULARY_FILE)).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="supported"):
        bpe.Vocabulary(str(tmp_path / "other.json"))


def test_generated_document_counts_and_encodings_match_reference_tokenizers(
    spark, generated_dir
):
    sp_tokenizer = SentencePieceProcessor(resolve_tokenizer_path(PIECE_MODEL))
    hf_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY))
    expected_counts, expected_encodings = [], []
    for doc in read_table_rows(generated_dir):
        count = len(sp_tokenizer.encode(doc["text"]))
        ids = hf_tokenizer.encode(doc["text"], add_special_tokens=False).ids
        expected_counts.append(
            (doc["doc_id"], len(doc["text"].encode()), count, count > 4096)
        )
        decoded = hf_tokenizer.decode(ids, skip_special_tokens=False)
        expected_encodings.append(
            (doc["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert collect_rows(queries.token_counts(spark, generated_dir)) == in_order(
        expected_counts
    )
    assert collect_rows(queries.encoded_documents(spark, generated_dir)) == in_order(
        expected_encodings
    )
