"""Predefined corpus queries. Each applies one operator to a whole table in a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    left,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from fareline.llm import bpe, spans, syncmers
from fareline.llm.jaccard import cluster_similar_documents
from fareline.llm.mixing import mix_sources
from fareline.llm.neighbours import with_next_row
from fareline.llm.passages import remove_repeated_passages
from fareline.llm.personal_data import RECOGNIZERS, find_personal_data
from fareline.llm.quality import QualityModel, score_quality, train_quality_model
from fareline.llm.secret_scan import RULES, find_secrets
from fareline.llm.texts import text_or_empty
from fareline.llm.token_counts import count_tokens
from fareline.llm.vector_join import near_duplicate_vectors
from fareline.operators.frames import repartition_for_parallelism
from fareline.sources.datasets import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with all its columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def build_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on ``docs``, excluding the labels of held-out documents."""
    labels = docs.sparkSession.read.parquet(table_path(data_dir, "labels"))
    return train_quality_model(docs, labels.filter(~_is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A third are ``held_out`` for model evaluation."""
    docs = _read_texts(spark, data_dir)
    return score_quality(docs, build_quality_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in a data mix that weights each source by the square root of its size."""
    return mix_sources(read_documents(spark, data_dir).select("doc_id", "source"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return cluster_similar_documents(_read_texts(spark, data_dir))


def fingerprint_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint and its similarity to an edited copy and to an unrelated document.

    The unrelated document is the next by descending id. Its prefix replaces the last third of the edited copy.
    """

    def add_fingerprint_columns(df: DataFrame, prefix: str = "") -> DataFrame:
        df = syncmers.add_fingerprints(
            df, text_column=f"{prefix}text", name=f"{prefix}anchors"
        )
        return df.withColumn(f"{prefix}marks", syncmers.marks(col(f"{prefix}anchors")))

    def similarity_to(prefix: str) -> Column:
        return syncmers.text_similarity(
            col("text"), col("marks"), col(f"{prefix}text"), col(f"{prefix}marks")
        )

    docs = read_documents(spark, data_dir).select(
        "doc_id", text_or_empty("text").alias("text")
    )
    docs = with_next_row(docs, add_fingerprint_columns, ["text", "marks"]).withColumn(
        "n_chars", length("text")
    )
    edit_length = floor(col("n_chars") / 3)
    edited_text = concat(
        left("text", col("n_chars") - edit_length), left("next_text", edit_length)
    )
    return add_fingerprint_columns(
        docs.withColumn("edited_text", edited_text), "edited_"
    ).select(
        "doc_id",
        col("n_chars").cast("long"),
        sha2("edited_text", 256).alias("edited_sha256"),
        syncmers.format_fingerprint(col("anchors")).alias("fingerprint"),
        syncmers.format_fingerprint(col("edited_anchors")).alias("edited_fingerprint"),
        similarity_to("edited_").alias("near_edited"),
        similarity_to("next_").alias("near_next"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report what was removed."""
    passages = col("passages")
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        ((size(passages) > 0) | col("is_source")).alias("has_repeats"),
        size(passages).cast("long").alias("n_removed_passages"),
        aggregate(
            passages["n_words"], lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("n_removed_words"),
        "passages",
        "text",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at a cosine threshold of 0.93, its cluster, and whether to keep it."""
    return near_duplicate_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document: rule matches, and other tokens with the same formats."""
    return _build_span_report(
        find_secrets(_read_texts(spark, data_dir)), col("secrets"), list(RULES)
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens of each document, and flag documents that exceed the context window."""
    return count_tokens(
        _read_texts(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    ).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: unambiguous kinds, and matches confirmed by a checksum or their context."""
    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain]
    return _build_span_report(
        find_personal_data(_read_texts(spark, data_dir)),
        col("personal_data"),
        base_kinds,
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of the token ids and of the decoded text."""
    vocabulary = bpe.Vocabulary(resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir))
    return bpe.encode_and_decode(_read_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        size("tokens.ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("tokens.ids").cast("ARRAY<STRING>")), 256).alias(
            "ids_sha256"
        ),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_documents(spark, data_dir).select("doc_id", "text"), "doc_id"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _build_span_report(
    docs: DataFrame, findings: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Report per document: the count of each base kind, a digest of those spans, all spans, and the non-base count."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(findings, lambda span: span["kind"].isin(*kinds))

    return docs.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(spans.format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        spans.format_spans(findings).alias("spans"),
        (size(findings) - size(filter_by_kind(*base_kinds)))
        .cast("long")
        .alias("n_added"),
    )
