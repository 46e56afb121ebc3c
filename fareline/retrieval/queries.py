"""Retrieval jobs that read from a data directory and write to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.nearest import find_nearest_neighbours
from fareline.retrieval.answers import AnswerGenerator
from fareline.retrieval.embedding import DEFAULT_MODEL, Model
from fareline.retrieval.index import VectorIndex
from fareline.retrieval.store import DocumentStore
from fareline.sources.datasets import read_table
from fareline.warehouse import Warehouse


def embed_documents(
    spark: SparkSession, data_dir: str, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Embed every document that contains a letter or digit, and return the stored vectors."""
    return DocumentStore(Warehouse.scratch(spark), model).replace(
        read_table(spark, data_dir, "documents")
    )


def retrieve_documents_for_questions(
    spark: SparkSession, data_dir: str, k: int = 5, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Embed and store all documents, then find the ``k`` nearest to each text question."""
    store = DocumentStore(Warehouse.scratch(spark), model)
    store.replace(read_table(spark, data_dir, "documents"))
    return store.search(read_table(spark, data_dir, "benchmark"), k)


def answer_questions_with_context(
    spark: SparkSession, data_dir: str, generator: AnswerGenerator | None = None
) -> DataFrame:
    """Answer each text question from its retrieved documents, citing the sources."""
    questions_df, documents_df = (
        read_table(spark, data_dir, name) for name in ("benchmark", "documents")
    )
    store = DocumentStore(Warehouse.scratch(spark))
    store.replace(documents_df)
    return store.answer(questions_df, documents_df, generator)


def retrieve_context(
    spark: SparkSession, data_dir: str, k: int = 5, dimensions: int = 64
) -> DataFrame:
    """Find the exact ``k`` nearest stored vectors for each question embedding."""
    questions_df = read_table(spark, data_dir, "question_vectors")
    return find_nearest_neighbours(
        questions_df, read_table(spark, data_dir, "embeddings"), k, dimensions
    )


def retrieve_context_approx(
    spark: SparkSession, data_dir: str, k: int = 5, dimensions: int = 64
) -> DataFrame:
    """Build an IVF index and find the approximate ``k`` nearest vectors for each question embedding."""
    index = VectorIndex(Warehouse.scratch(spark), "vectors", dimensions)
    index.build(read_table(spark, data_dir, "embeddings"))
    return index.search(read_table(spark, data_dir, "question_vectors"), k)
