"""Vectorized BPE merging for a batch of words, applied in rounds over a flat array of their symbols."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fareline.llm.arrays import (
    change_mask,
    list_parent_indices,
    concat_ranges,
    run_offsets,
)


class MergeTable:
    """A vocabulary's BPE merge rules, stored as sorted pair keys for binary search."""

    def __init__(self, merges: np.ndarray, max_token_length: int) -> None:
        """``merges`` has one row per merge, in rank order: the left ID, the right ID and the merged ID."""
        left, right, self._merged = merges.astype(np.int64).T
        self._no_merge = len(merges)
        self._reach = max_token_length
        creation_rank = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_rank, self._merged, np.arange(len(merges)))
        if (
            np.maximum(creation_rank[left], creation_rank[right])
            >= np.arange(len(merges))
        ).any():
            raise ValueError(
                "every merge must rank after the merges that make its two parts"
            )
        keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = keys[self._ranks]

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's initial symbols and return the resulting tokens and word offsets.

        Each round merges the lowest-ranked pairs in every word and drops words with no merges left. Only pairs
        adjacent to a merge are looked up again.
        """
        tokens = np.full(len(symbols), -1, np.int32)
        symbols, positions, word_ids = (
            symbols.astype(np.int64),
            np.arange(len(symbols)),
            list_parent_indices(offsets),
        )
        # Rank of the pair starting at each symbol.
        ranks, stale = np.empty(len(symbols), np.int64), np.ones(len(symbols), bool)
        while len(symbols):
            word_offsets = run_offsets(change_mask(word_ids))
            ranks[word_offsets[1:] - 1], stale[word_offsets[1:] - 1] = (
                self._no_merge,
                False,
            )
            pairs = np.flatnonzero(stale)
            ranks[pairs] = self._look_up(symbols[pairs] << 32 | symbols[pairs + 1])

            active = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]) < self._no_merge,
                np.diff(word_offsets),
            )
            tokens[positions[~active]] = symbols[~active]
            pairs = self._due(ranks, word_offsets)
            symbols[pairs], active[pairs + 1] = self._merged[ranks[pairs]], False
            stale[:] = False
            stale[pairs] = stale[pairs - 1] = True
            active = np.flatnonzero(active)
            symbols, positions, word_ids, ranks, stale = (
                array[active] for array in (symbols, positions, word_ids, ranks, stale)
            )
        positions = np.flatnonzero(tokens >= 0)
        return tokens[positions], np.searchsorted(positions, offsets)

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair. Pairs repeat across words, so each distinct key is looked up once."""
        encoded = pa.array(keys).dictionary_encode()
        distinct_keys = encoded.dictionary.to_numpy()
        indices = np.searchsorted(self._keys, distinct_keys)
        return np.where(
            self._keys[indices] == distinct_keys, self._ranks[indices], self._no_merge
        ).take(encoded.indices)

    def _due(self, ranks: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the indices of the pairs to merge in this round.

        In a very long word a local minimum rank is enough, since a merge farther away than the maximum token length
        cannot affect a pair. Words are split into blocks of that length, each compared with its two neighbours.
        """
        blocks_per_word = -(-np.diff(word_offsets) // self._reach)
        block_indices = concat_ranges(np.zeros_like(blocks_per_word), blocks_per_word)
        block_starts = (
            np.repeat(word_offsets[:-1], blocks_per_word) + block_indices * self._reach
        )
        block_min = np.minimum.reduceat(ranks, block_starts)
        local_min = block_min.copy()
        later_blocks = np.flatnonzero(block_indices)
        local_min[later_blocks] = np.minimum(
            block_min[later_blocks], block_min[later_blocks - 1]
        )
        local_min[later_blocks - 1] = np.minimum(
            local_min[later_blocks - 1], block_min[later_blocks]
        )
        should_merge = (
            ranks == np.repeat(local_min, np.diff(block_starts, append=len(ranks)))
        ) & (ranks < self._no_merge)

        # Pairs overlap in a run of identical symbols, so merge every other pair from the start of the run.
        overlapping = np.flatnonzero(~change_mask(ranks) & (ranks < self._no_merge))
        run_bounds = run_offsets(change_mask(overlapping - np.arange(len(overlapping))))
        run_starts = np.repeat(overlapping[run_bounds[:-1]] - 1, np.diff(run_bounds))
        should_merge[overlapping] &= should_merge[run_starts] & (
            (overlapping - run_starts) % 2 == 0
        )
        return np.flatnonzero(should_merge)
