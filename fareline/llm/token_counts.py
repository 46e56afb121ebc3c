"""Token counting for SentencePiece BPE models, without materializing the tokens.

A word's symbols are stored in a linked list, and its adjacent pairs in a min-heap ordered by rank. Each merge
removes one symbol, so the token count is the number of initial symbols minus the number of merges.
"""

from __future__ import annotations

import sys
from heapq import heapify, heappop, heappush
from itertools import pairwise, repeat
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from fareline.llm.arrays import segment_sums
from fareline.llm.texts import code_points, split_before, make_text_udf, text_or_empty

REMEMBERED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 64
_SPACE_MARK = "▁"


def count_tokens(
    docs: DataFrame, model_file: str, text_column: str = "text", name: str = "n_tokens"
) -> DataFrame:
    """Add a column with the token count of each full text, excluding BOS and EOS tokens.

    Null or empty texts have zero tokens, and control token literals are treated as plain text. Rows are counted
    independently of other rows and columns, without a shuffle. The model is loaded on the driver and sent with the tasks.
    """
    return docs.withColumn(
        name,
        make_text_udf(TokenCounter(model_file).counts, "LONG")(
            text_or_empty(text_column)
        ),
    )


class TokenCounter:
    """Counts tokens using a model's merge ranks, with a per-task cache of token counts by word."""

    def __init__(self, model_file: str) -> None:
        pieces, self._leading_space = _read_pieces(model_file)
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(pieces.values()), reverse=True), 1)
        }
        self._ranks = {
            piece: rank_by_score[score]
            for piece, score in pieces.items()
            if len(piece) > 1
        }
        self._alphabet = frozenset(piece for piece in pieces if len(piece) == 1)
        self._counts: dict[str, int] = {}

        # Two characters that are not adjacent in any piece are never merged, so a text can be split between them.
        mergeable = sorted(
            {ord(character) for piece in self._ranks for character in piece}
        )
        self._letters = np.zeros(max(mergeable, default=0) + 2, np.int32)
        self._letters[mergeable] = np.arange(1, len(mergeable) + 1)
        self._parted = np.ones((len(mergeable) + 1,) * 2, bool)
        for left, right in {pair for piece in self._ranks for pair in pairwise(piece)}:
            self._parted[self._letters[ord(left)], self._letters[ord(right)]] = False

    def counts(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        if self._leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        texts = pc.replace_substring(texts, _SPACE_MARK, " ")
        char_ids = self._letters.take(code_points(texts)[0], mode="clip")
        words = split_before(
            texts,
            self._parted.take(np.roll(char_ids, 1) * len(self._parted) + char_ids),
        )

        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._counts.get, distinct_words, repeat(0)),
            np.int64,
            len(distinct_words),
        )
        uncached = counts == 0
        counts[uncached] = [self._count_word(word) for word in distinct_words[uncached]]
        return pa.array(segment_sums(counts[words.codes], words.offsets))

    def _count_word(self, word: str) -> int:
        if len(word) == 1:
            return 1 if word in self._alphabet else len(word.encode())
        count = len(word) - count_merges(word, self._ranks)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self._counts) >= REMEMBERED_WORDS:
                self._counts.clear()
            self._counts[word] = count
        return count


def count_merges(word: str, ranks: dict[str, int]) -> int:
    """Count the BPE merges in a word, merging the lowest-ranked adjacent pair first (leftmost on ties).

    Ranks start at 1. Symbols are identified by start position; ``next_pos`` and ``prev_pos`` link to their neighbours.
    """
    get_rank, length = ranks.get, len(word)
    heap = [
        (rank, left, left + 2)
        for left, rank in enumerate(map(get_rank, map(add, word, word[1:])))
        if rank
    ]
    heapify(heap)
    next_pos = [*range(1, length + 2)]
    prev_pos = [*range(-1, length)]
    merges = 0
    while heap:
        _, left, end = heappop(heap)
        right = next_pos[left]
        # Skip stale entries: a pair stays in the heap after one of its symbols is merged with another.
        if right >= end or next_pos[right] != end:
            continue
        merges += 1
        next_pos[left], next_pos[right], prev_pos[end] = end, sys.maxsize, left
        if left and (rank := get_rank(word[prev_pos[left] : end])):
            heappush(heap, (rank, prev_pos[left], end))
        if end < length and (rank := get_rank(word[left : next_pos[end]])):
            heappush(heap, (rank, left, next_pos[end]))
    return merges


def _read_pieces(model_file: str) -> tuple[dict[str, float], bool]:
    """Return the scores of the normal pieces (written with plain spaces) and whether the model adds a leading space."""
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(model_file).read_bytes())
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    if (
        trainer.model_type != trainer.BPE
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or any(
            piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces
        )
    ):
        raise ValueError(
            f"{model_file} is not a plain BPE model with byte fallback that leaves its text unchanged"
        )
    normal_pieces = (piece for piece in model.pieces if piece.type == piece.NORMAL)
    return {
        piece.piece.replace(_SPACE_MARK, " "): piece.score for piece in normal_pieces
    }, normalizer.add_dummy_prefix
