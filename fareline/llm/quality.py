"""Document quality classifier: a small neural network on mean-pooled word vectors learned from the whole corpus.

The model has a fixed size of about 4 MB and is serialized with the tasks, so scoring is one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from fareline.functions.names import column
from fareline.llm.network import Network, fit_network
from fareline.llm.texts import make_text_udf, text_or_empty
from fareline.llm.word_vectors import learn_word_vectors, pool_word_vectors

MAX_TRAINING_ROWS = 30_000


@dataclass(frozen=True)
class QualityModel:
    """Model fitted by :func:`train_quality_model`. If ``network`` is None, every text scores ``base_rate``."""

    word_vectors: np.ndarray
    network: Network | None
    base_rate: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        if self.network is None:
            return pa.array(np.full(len(texts), self.base_rate))
        # Round because the low-order bits of a matrix product depend on the other rows in the batch.
        return pa.array(
            self.network.probabilities(
                pool_word_vectors(self.word_vectors, texts)
            ).round(9)
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train word vectors on all ``docs``, and the network on those labelled 1 (high quality) or 0 in ``labels``.

    The network is fitted on at most ``max_training_rows`` labelled documents, sampled by a hash of their id. Scores
    depend only on the text. Null, non-binary and conflicting labels are ignored, as are labels with no matching
    document, and duplicate labels count once. Unless both classes are present, the model scores every text with
    the Laplace-smoothed positive rate, which is 0.5 for empty tables.
    """
    vectors = learn_word_vectors(docs, text_column)
    id_hash = xxhash64(col("id").cast("string"))
    valid_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).try_cast("double").alias("label"),
    )
    valid_labels = valid_labels.filter(col("id").isNotNull() & col("label").isin(0, 1))
    valid_labels = (
        valid_labels.groupBy("id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    texts = docs.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    sample = (
        valid_labels.join(texts.select("id"), "id", "left_semi")
        .orderBy(id_hash)
        .limit(max_training_rows)
    )

    features_udf = make_text_udf(partial(_extract_features, vectors), "ARRAY<FLOAT>")
    examples = texts.join(broadcast(sample), "id").select(
        id_hash.alias("draw"), "label", features_udf("text").alias("x")
    )
    examples = (
        examples.groupBy("draw", "label")
        .agg(F.min("x").alias("x"))
        .toArrow()
        .sort_by("draw")
    )

    targets = examples["label"].to_numpy()
    base_rate = float((targets.sum() + 1) / (len(targets) + 2))
    if len(set(targets)) < 2:
        return QualityModel(vectors, None, base_rate)
    feature_matrix = (
        examples["x"].combine_chunks().flatten().to_numpy().reshape(len(targets), -1)
    )
    return QualityModel(vectors, fit_network(feature_matrix, targets), base_rate)


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text", name: str = "score"
) -> DataFrame:
    """Add a column with the calibrated probability that each document is high quality, based on its full text.

    Null is treated as the empty string and scored like any other text. Identical texts get identical scores.
    """
    return docs.withColumn(
        name, make_text_udf(model.scores, "DOUBLE")(text_or_empty(text_column))
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose :func:`score_quality` score is at least ``min_score``, without adding columns."""
    return docs.filter(
        make_text_udf(model.scores, "DOUBLE")(text_or_empty(text_column)) >= min_score
    )


def _extract_features(vectors: np.ndarray, texts: pa.Array) -> pa.Array:
    pooled = pool_word_vectors(vectors, texts)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * pooled.shape[1], pooled.reshape(-1)
    )
