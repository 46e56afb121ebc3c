"""Probabilistic automata over ASCII strings, inferred from examples by ALERGIA (Carrasco and Oncina, 1994).

The algorithm builds a frequency prefix tree from the examples and traverses it from the root. A state is merged into
an already accepted (red) state if their suffix frequencies do not differ significantly.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

from fareline.llm.arrays import lengths_to_offsets, list_parent_indices, concat_ranges

PIECE_LENGTH = 256
"""Longer strings are split into chunks of this length for training and scoring."""

# Character classes that credential generators sample from. The first three cover the hexadecimal digits.
CHARACTER_CLASSES = (
    string.digits,
    "abcdef",
    "ABCDEF",
    string.ascii_lowercase[6:],
    string.ascii_uppercase[6:],
)
_END = ""
_UNSEEN_PROBABILITY = 1e-5
_LITERAL_SHARE, _LITERAL_EXAMPLES = 0.15, 4


@dataclass(frozen=True)
class Automaton:
    """A transition table indexed by state and character, with log2 transition and termination probabilities."""

    next_state: np.ndarray
    step_bits: np.ndarray
    end_bits: np.ndarray

    def log_likelihoods(
        self, char_codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the log2 probability of each range of ``char_codes`` (all below 128), vectorized across ranges."""
        offsets = lengths_to_offsets(-((starts - ends) // PIECE_LENGTH))
        range_ids = list_parent_indices(offsets)
        chunk_starts = starts[range_ids] + PIECE_LENGTH * concat_ranges(
            np.zeros_like(starts), np.diff(offsets)
        )
        lengths = np.minimum(ends[range_ids] - chunk_starts, PIECE_LENGTH)
        order = np.argsort(lengths)
        range_ids = range_ids[order]
        chunk_starts = chunk_starts[order]
        lengths = lengths[order]

        states = np.zeros(len(range_ids), np.intp)
        log_probs = np.zeros(len(range_ids))
        for step in range(lengths.max(initial=0)):
            active = slice(np.searchsorted(lengths, step, "right"), None)
            transitions = states[active] * 128 + char_codes[chunk_starts[active] + step]
            log_probs[active] += self.step_bits.take(transitions)
            states[active] = self.next_state.take(transitions)
        return np.bincount(range_ids, log_probs + self.end_bits[states], len(starts))


@dataclass(eq=False)
class _State:
    """A state's next-symbol counts, including end of string, and its outgoing transitions."""

    counts: Counter = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)


def infer_automaton(examples: Sequence[str], significance: float = 0.01) -> Automaton:
    """Infer an automaton from example strings. A lower ``significance`` merges more states."""
    chunks = [
        text[i : i + PIECE_LENGTH]
        for text in sorted(examples)
        for i in range(0, len(text), PIECE_LENGTH)
    ]
    red = [_build_prefix_tree(chunks)]
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (parent, symbol, child)
        for parent in red
        for symbol, child in parent.children.items()
        if child not in red
    ]:
        parent, symbol, state = max(frontier, key=lambda edge: edge[2].counts.total())
        merge_target = next(
            (
                red_state
                for red_state in red
                if _are_compatible(red_state, state, bound_factor)
            ),
            None,
        )
        if merge_target is None:
            red.append(state)
        else:
            parent.children[symbol] = merge_target
            _merge_states(merge_target, state)
    return _compile_automaton(red)


def _build_prefix_tree(examples: Sequence[str]) -> _State:
    """Build a prefix tree whose symbols are literal characters in frequent prefixes and character classes elsewhere."""
    char_to_class = {
        char: char_class for char_class in CHARACTER_CLASSES for char in char_class
    }
    prefix_counts = Counter(
        text[: end + 1] for text in examples for end in range(len(text))
    )
    min_support = max(_LITERAL_EXAMPLES, _LITERAL_SHARE * len(examples))
    root = _State()
    for text in examples:
        state = root
        for i, char in enumerate(text):
            symbol = (
                char
                if prefix_counts[text[: i + 1]] >= min_support
                else char_to_class.get(char, char)
            )
            state.counts[symbol] += 1
            state = state.children.get(symbol) or state.children.setdefault(
                symbol, _State()
            )
        state.counts[_END] += 1
    return root


def _are_compatible(red_state: _State, candidate: _State, bound_factor: float) -> bool:
    """Apply Hoeffding's test to every symbol frequency of the two states and their corresponding successors."""
    stack = [(red_state, candidate)]
    while stack:
        left, right = stack.pop()
        n_left, n_right = left.counts.total(), right.counts.total()
        bound = bound_factor * (n_left**-0.5 + n_right**-0.5)
        if any(
            abs(left.counts[x] / n_left - right.counts[x] / n_right) > bound
            for x in left.counts | right.counts
        ):
            return False
        if n_right > bound_factor**2:
            stack += [
                (left.children[x], child)
                for x, child in right.children.items()
                if x in left.children
            ]
    return True


def _merge_states(red_state: _State, subtree: _State) -> None:
    stack = [(red_state, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                stack.append((target.children[symbol], child))


def _compile_automaton(states: list[_State]) -> Automaton:
    """Compile states into lookup tables. Unseen characters get a low-probability self-loop."""
    next_state = np.repeat(np.arange(len(states)), 128).reshape(-1, 128)
    step_probs = np.full((len(states), 128), _UNSEEN_PROBABILITY)
    end_probs = np.full(len(states), _UNSEEN_PROBABILITY)
    for state_id, state in enumerate(states):
        end_probs[state_id] += state.counts[_END] / state.counts.total()
        # Process character classes first so that a literal character's transition takes precedence.
        for symbol in sorted(state.children, key=len, reverse=True):
            char_codes = [min(ord(char), 127) for char in symbol]
            step_probs[state_id, char_codes] += (
                state.counts[symbol] / state.counts.total() / len(char_codes)
            )
            next_state[state_id, char_codes] = states.index(state.children[symbol])
    totals = step_probs.sum(axis=1) + end_probs
    return Automaton(
        next_state, np.log2(step_probs / totals[:, None]), np.log2(end_probs / totals)
    )
