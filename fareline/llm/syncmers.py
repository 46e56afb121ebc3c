"""Document fingerprints from closed syncmers (Edgar, 2021), using built-in Spark functions.

A k-mer (k consecutive words) is an anchor if its minimum-hash s-mer is its first or its last. Selection depends
only on the k-mer itself, so a passage has the same anchors at any position, and an edit changes only the anchors
it overlaps. Anchor density is 2 / (k - s + 1), and every window of 2k - s - 1 words contains an anchor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    concat_ws,
    get,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fareline.functions.arrays import let
from fareline.llm.texts import text_or_empty

# Kana and Chinese characters are written without spaces, so each of them counts as a word.
_WORD_PATTERN = r"[^\s\x{3040}-\x{9FFF}]+|[\x{3040}-\x{9FFF}]"
_ANCHORS_SCHEMA = "ARRAY<STRUCT<position: INT, hash: INT>>"


def add_fingerprints(
    docs: DataFrame,
    k: int = 8,
    s: int = 2,
    text_column: str = "text",
    name: str = "anchors",
) -> DataFrame:
    """Add a column with the ``position`` and 32-bit ``hash`` of every anchor in the full text, in text order.

    Positions are zero-based word indices. A text of fewer than 3k words would have almost no anchors, so it is
    tokenized by character instead; if it still has none, the whole text is one anchor. A null or empty text has no
    anchors. Rows are processed independently, so identical texts get identical anchors regardless of other columns.

    Word-level anchors never match character-level ones; use :func:`text_similarity` to compare texts of any length.
    """
    if not 1 <= s <= k - 3:
        raise ValueError("s must lie between 1 and k - 3")

    def compute_anchors(text: Column) -> Column:
        words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
        return _select_anchors(
            text,
            when(_has_enough_words(text, k), words).otherwise(split(text, "")),
            k,
            s,
        )

    return docs.withColumn(name, let(text_or_empty(text_column), compute_anchors))


def _has_enough_words(text: Column, k: int) -> Column:
    """Check whether a text has at least 3k words, without scanning beyond them."""
    return text.rlike(rf"^(?>\s*+(?:{_WORD_PATTERN})){{{3 * k}}}")


def _select_anchors(text: Column, tokens: Column, k: int, s: int) -> Column:
    fallback = F.filter(
        F.array(struct(lit(0), F.hash(text))).cast(_ANCHORS_SCHEMA),
        lambda _: text != "",
    )
    syncmers = let(tokens, lambda bound: _closed_syncmers(bound, k, s))
    return let(syncmers, lambda bound: when(size(bound) > 0, bound).otherwise(fallback))


def _closed_syncmers(tokens: Column, k: int, s: int) -> Column:
    def gather(
        array: Column, position: Column, offsets: range | list[int]
    ) -> list[Column]:
        return [
            get(array, position + offset if offset else position) for offset in offsets
        ]

    def select_syncmers(smer_hashes: Column) -> Column:
        def is_closed(position: Column) -> Column:
            first, *middle, last = gather(smer_hashes, position, range(k - s + 1))
            return least(first, last) <= least(*middle)

        # Together, the s-mers at these offsets cover the whole k-mer.
        smer_offsets = [*range(0, k - s, s), k - s]
        positions = F.filter(sequence(lit(0), size(tokens) - k), is_closed)
        return transform(
            positions,
            lambda i: struct(
                i.alias("position"),
                F.hash(*gather(smer_hashes, i, smer_offsets)).alias("hash"),
            ),
        )

    hashes = transform(
        sequence(lit(0), size(tokens) - s),
        lambda i: xxhash64(*gather(tokens, i, range(s))),
    )
    return when(size(tokens) >= k, let(hashes, select_syncmers))


def marks(anchors: Column) -> Column:
    """Return the feature set used to compare fingerprints: a hash of each anchor and of each consecutive anchor pair.

    A pair hash combines both anchor hashes and the distance between them. It matches only when the anchors have the
    same order and spacing, but does not depend on the passage's absolute position.
    """

    def hash_pair(anchor: Column, i: Column) -> Column:
        previous = get(anchors, i - 1)
        return F.hash(
            anchor["hash"], previous["hash"], anchor["position"] - previous["position"]
        )

    return array_union(anchors["hash"], transform(anchors, hash_pair))


def jaccard_similarity(left_marks: Column, right_marks: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' :func:`marks`, from 0 to 1. Two empty texts score 1."""
    total_size = size(left_marks) + size(right_marks)
    intersection_size = size(array_intersect(left_marks, right_marks))
    return let(
        intersection_size,
        lambda n_shared: coalesce(
            try_divide(n_shared, total_size - n_shared), lit(1.0)
        ),
    )


def text_similarity(
    left: Column,
    left_marks: Column,
    right: Column,
    right_marks: Column,
    k: int = 8,
    s: int = 2,
) -> Column:
    """Return the :func:`jaccard_similarity` of two non-null texts, given their :func:`marks` for ``k`` and ``s``.

    Both use the same tokenization: if only one is short enough to be tokenized by character, the other is retokenized.
    """

    def compute_char_marks(text: Column) -> Column:
        return let(_select_anchors(text, split(text, ""), k, s), marks)

    char_similarity = let(
        compute_char_marks(left),
        lambda a: let(compute_char_marks(right), lambda b: jaccard_similarity(a, b)),
    )
    same_tokenization = _has_enough_words(left, k) == _has_enough_words(right, k)
    return when(
        same_tokenization, jaccard_similarity(left_marks, right_marks)
    ).otherwise(char_similarity)


def format_fingerprint(anchors: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` entries, one per anchor, with hexadecimal hashes."""
    formatted = transform(
        anchors,
        lambda anchor: concat_ws(
            ":", anchor["position"], F.hex(anchor["hash"].bitwiseAND(0xFFFFFFFF))
        ),
    )
    return concat_ws(" ", formatted)
