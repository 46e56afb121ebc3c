"""Pipeline from raw documents to training tokens: quality filter, deduplicate, redact secrets, mix sources, tokenize.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last preserve
the document schema. Null text is treated as empty, and every stage accepts an empty table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, struct, when

from fareline.llm import bpe
from fareline.llm.jaccard import drop_near_duplicates
from fareline.llm.mixing import mix_sources
from fareline.llm.quality import filter_by_quality
from fareline.llm.queries import (
    WORD_VOCABULARY,
    build_quality_model,
    read_documents,
    resolve_tokenizer_path,
)
from fareline.llm.secret_scan import find_secrets
from fareline.llm.spans import redact
from fareline.llm.steps import run_resumable_step, materialize
from fareline.operators.frames import repartition_for_parallelism
from fareline.sources.datasets import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Without labels, keep all."""
    docs = repartition_for_parallelism(docs, "doc_id")
    return filter_by_quality(docs, build_quality_model(docs, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group. Rows with a null ID are always kept."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with its type name and recompute ``n_chars`` for redacted documents."""
    df = find_secrets(
        repartition_for_parallelism(docs, "doc_id").select(
            struct("*").alias("row"), "text"
        )
    )
    df = df.withColumn("text", redact(col("row.text"), col("secrets")))
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("row.n_chars"))
    redacted_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return df.select(redacted_row.alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave documents by source, downsampling each source to its mixture weight."""
    return mix_sources(
        docs.select(struct("*").alias("row"), "doc_id", "source"), interleaved=True
    ).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and a hash of the decoded text. Avoids a shuffle to preserve the mix order."""
    return bpe.encode_and_decode(
        docs, bpe.Vocabulary(resolve_tokenizer_path(WORD_VOCABULARY))
    ).select(
        "doc_id",
        "lang",
        "source",
        size("tokens.ids").cast("long").alias("n_tokens"),
        col("tokens.ids").alias("token_ids"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint outputs in the shared directory ``work_dir`` and skip completed stages.

    Use a new ``work_dir`` whenever the input tables or the stages change.
    """
    path = table_path(sf_dir, "documents")
    for name, stage in STAGES:
        path = run_resumable_step(
            spark, partial(stage, spark, sf_dir=sf_dir), path, work_dir, name
        )
    return spark.read.parquet(path)
