"""Embed text as unit vectors, using built-in Spark functions or a user-supplied model."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    get,
    lit,
    pmod,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fareline.functions.arrays import histogram, let
from fareline.functions.text import words
from fareline.operators.frames import (
    register_module_by_value,
    repartition_for_parallelism,
    with_column_evaluated_once,
)

register_module_by_value(__name__)

# Encodes a batch of texts as a matrix with one row per text. A text's vector must not depend on the rest of the batch.
Encoder = Callable[[list[str]], np.ndarray]

_ENCODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class FeatureHashingModel:
    """Signed feature hashing of distinct unigrams and bigrams. Needs no training, external service or Python UDF.

    Cosine similarity estimates the overlap between two texts, with noise of 1 / sqrt(dimensions).
    """

    dimensions: int = 1024

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with an ``embedding`` column."""
        sums = let(let(words(col("text")), self._counts), self._signed_sums)
        return with_column_evaluated_once(
            df, "embedding", let(sums, _l2_normalize)
        ).drop("text")

    def _counts(self, tokens: Column) -> Column:
        """Count the terms hashed to each dimension: all positive-sign counts, followed by all negative-sign counts."""
        bigrams = transform(
            tokens, lambda token, i: when(i > 0, xxhash64(get(tokens, i - 1), token))
        )
        bigrams = array_compact(array_distinct(bigrams))
        unigrams = array_distinct(transform(tokens, lambda token: xxhash64(token)))
        # Unigrams mostly identify the language while bigrams identify the passage, so bigrams get double weight.
        terms = let(bigrams, lambda hashes: concat(unigrams, hashes, hashes))
        buckets = transform(
            terms, lambda term: pmod(term, lit(2 * self.dimensions)).cast("int")
        )
        return histogram(buckets, 2 * self.dimensions)

    def _signed_sums(self, counts: Column) -> Column:
        positive, negative = (
            F.slice(counts, start, self.dimensions)
            for start in (1, self.dimensions + 1)
        )
        return zip_with(positive, negative, lambda pos, neg: (pos - neg).cast("double"))


@dataclass(frozen=True)
class EmbeddingModel:
    """A user-supplied model with vectors of size ``dimensions``. Each task calls ``load`` once to get its encoder."""

    load: Callable[[], Encoder]
    dimensions: int

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with an ``embedding`` column."""
        return df.mapInArrow(
            self.embed_batches,
            f"{df.drop('text').schema.toDDL()}, embedding ARRAY<FLOAT>",
        )

    def embed_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Load the encoder and embed the record batches of one partition."""
        encode = self.load()
        for batch in batches:
            for start in range(0, len(batch), _ENCODE_BATCH_SIZE):
                chunk = batch.slice(start, _ENCODE_BATCH_SIZE)
                vectors = np.reshape(
                    encode(chunk["text"].to_pylist()), (len(chunk), self.dimensions)
                )
                yield chunk.drop_columns("text").append_column(
                    "embedding", _to_normalized_list_array(vectors)
                )


Model = FeatureHashingModel | EmbeddingModel
DEFAULT_MODEL = FeatureHashingModel()


def embed(df: DataFrame, id_column: str, model: Model = DEFAULT_MODEL) -> DataFrame:
    """Return the ID and ``embedding`` of each ``text``, without chunking. Null is treated as an empty string."""
    return model.apply(
        repartition_for_parallelism(
            df.select(id_column, coalesce("text", lit("")).alias("text")), id_column
        )
    )


def _l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit length, mapping a zero vector to the first basis vector.

    Zero vectors come from texts with no words, or very short texts whose signed hashes cancel out.
    """

    def divide_by_norm(norm: Column) -> Column:
        basis_vector = transform(vector, lambda _, i: (i == 0).cast("float"))
        return when(
            norm > 0, transform(vector, lambda x: (x / norm).cast("float"))
        ).otherwise(basis_vector)

    return let(
        sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)), divide_by_norm
    )


def _to_normalized_list_array(vectors: np.ndarray) -> pa.Array:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    if not (np.isfinite(norms) & (norms > 0)).all():
        raise ValueError("the model returned a vector that is zero or not finite")
    values = (vectors / norms).astype(np.float32).ravel()
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1], values
    )
