"""A vector store for document embeddings, searchable with text questions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fareline.functions.text import LETTER_OR_DIGIT
from fareline.operators.nearest import find_nearest_neighbours
from fareline.retrieval.answers import (
    AnswerGenerator,
    compose_answers,
    select_supporting_passages,
)
from fareline.retrieval.embedding import DEFAULT_MODEL, Model, embed
from fareline.warehouse import Warehouse


@dataclass(frozen=True)
class DocumentStore:
    """A table of document embeddings and the model that produced them."""

    warehouse: Warehouse
    model: Model = DEFAULT_MODEL
    name: str = "document_vectors"

    def replace(self, documents: DataFrame) -> DataFrame:
        """Embed the (doc_id, text) rows that contain a letter or digit, overwrite the table and return its rows."""
        valid_df = documents.filter(documents["text"].rlike(LETTER_OR_DIGIT))
        return self.warehouse.store(self.name, embed(valid_df, "doc_id", self.model))

    def search(self, questions_df: DataFrame, k: int) -> DataFrame:
        """Return the ``k`` nearest documents per (item_id, text): match_rank, doc_id and cosine similarity ``score``."""
        question_vectors_df = embed(
            questions_df, "item_id", self.model
        ).withColumnRenamed("item_id", "question_id")
        document_vectors_df = (
            self.warehouse.table(self.name).read().withColumnRenamed("doc_id", "vec_id")
        )
        matches_df = find_nearest_neighbours(
            question_vectors_df, document_vectors_df, k, self.model.dimensions
        )
        return matches_df.withColumnsRenamed(
            {"question_id": "item_id", "vec_id": "doc_id"}
        )

    def answer(
        self,
        questions_df: DataFrame,
        documents: DataFrame,
        generator: AnswerGenerator | None = None,
        k: int = 5,
    ) -> DataFrame:
        """Answer each question from its ``k`` nearest documents. ``documents`` supplies the text that was embedded."""
        return compose_answers(
            questions_df,
            select_supporting_passages(
                questions_df, self.search(questions_df, k), documents
            ),
            generator,
        )
