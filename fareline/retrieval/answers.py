"""Question answering over retrieved documents."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    format_string,
    length,
    lit,
    min_by,
    pandas_udf,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
)

from fareline.functions.text import sentences, words
from fareline.operators.frames import with_column_evaluated_once
from fareline.operators.joins import join_lookup
from fareline.storage import materialize

# A user-supplied language model that returns one response per prompt.
AnswerGenerator = Callable[[list[str]], list[str]]

NO_ANSWER = "The retrieved documents do not answer this question."
_PROMPT = "Answer the question from these passages alone, or say that they do not answer it.\n\n%s\n\nQuestion: %s"


def select_supporting_passages(
    questions_df: DataFrame,
    matches_df: DataFrame,
    documents_df: DataFrame,
    limit: int = 3,
    min_support: float = 0.15,
) -> DataFrame:
    """Return the top ``limit`` sentences from the matched documents of each ``item_id``, ranked by ``place``.

    A sentence's ``support`` is the fraction of the question's words that it contains. Words are weighted by
    length, because short words tend to be common.
    """

    def total_length(tokens: Column) -> Column:
        return length(array_join(tokens, ""))

    tokens_df = questions_df.select(
        "item_id", array_distinct(words(col("text"))).alias("asked")
    )
    retrieved_df = join_lookup(
        documents_df,
        materialize(matches_df.join(tokens_df, "item_id"), "matches"),
        "doc_id",
        "inner",
    )
    passage = explode(sentences(col("text"))).alias("passage")
    passages_df = retrieved_df.select(
        "item_id", "match_rank", "doc_id", "asked", passage
    )
    support = try_divide(
        total_length(array_intersect("asked", words(col("passage")))),
        total_length(col("asked")),
    )
    relevant_df = with_column_evaluated_once(passages_df, "support", support).where(
        col("support") >= min_support
    )

    distinct_df = relevant_df.groupBy("item_id", "passage", "support").agg(
        min_by("doc_id", "match_rank").alias("doc_id")
    )
    rank = row_number().over(
        Window.partitionBy("item_id").orderBy(desc("support"), "passage")
    )
    return distinct_df.withColumn("place", rank).where(col("place") <= limit)


def compose_answers(
    questions_df: DataFrame,
    passages_df: DataFrame,
    generator: AnswerGenerator | None = None,
) -> DataFrame:
    """Return one row per question with its ``answer``, ``source_doc_ids`` and highest passage ``support``.

    By default the answer quotes the passages, or is :data:`NO_ANSWER` if there are none. If a ``generator``
    is given, the answer is its response to a prompt built from the same citations and the question.
    """
    citations_df = passages_df.groupBy("item_id").agg(
        sort_array(collect_list(struct("place", "doc_id", "passage"))).alias("cited"),
        F.max("support").alias("support"),
    )
    citations = transform(
        "cited", lambda x: format_string('Document %d says: "%s"', x.doc_id, x.passage)
    )
    answer = coalesce(array_join(citations, " "), lit(NO_ANSWER))
    if generator:
        answer_udf = pandas_udf(
            lambda prompts: pd.Series(generator(prompts.tolist())), "string"
        )
        answer = answer_udf(format_string(_PROMPT, answer, "text"))
    return questions_df.join(citations_df, "item_id", "left").select(
        "item_id",
        col("text").alias("question"),
        answer.alias("answer"),
        coalesce(array_distinct("cited.doc_id"), array()).alias("source_doc_ids"),
        coalesce("support", lit(0.0)).alias("support"),
    )
