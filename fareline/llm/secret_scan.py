"""Detect credentials in text using regex rules and formats learned from known credentials.

The rules match obvious secrets, such as a value assigned to ``password``. Their matches, or any other labelled
credentials, are used to train one probabilistic automaton per label. Every long token is then scored by the
likelihood ratio of the best format to a background model of ordinary text, which detects keys that lack context.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import btrim, col, lit, row_number, substring, xxhash64

from fareline.llm.arrays import lengths_to_offsets
from fareline.llm.automata import PIECE_LENGTH, Automaton, infer_automaton
from fareline.llm.texts import (
    code_points,
    iter_batch_slices,
    make_text_udf,
    text_or_empty,
)

# Maps each kind to its pattern and the minimum length of the capture group, which is the secret itself.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
INFERRED = "inferred"
MIN_CANDIDATE_LENGTH = 12
MAX_FORMATS = 64
_SEPARATORS = "+/_.-"
_SECRETS_SCHEMA = (
    "ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG, format: STRING, bits: DOUBLE>>"
)


def extract_labelled_credentials(
    docs: DataFrame, text_column: str = "text"
) -> DataFrame:
    """Return one row per rule match: the ``credential``, with the rule's kind as its ``label``."""

    def extract_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("label", pa.string()), ("credential", pa.string())])
        for batch in batches:
            for row_slice in iter_batch_slices(batch[0]):
                records = [
                    {"label": kind, "credential": match[1]}
                    for _, kind, match in _find_rule_matches(batch[0][row_slice])
                ]
                yield pa.RecordBatch.from_pylist(records, schema)

    return docs.select(text_or_empty(text_column).alias("text")).mapInArrow(
        extract_matches, "label STRING, credential STRING"
    )


def learn_formats(
    credentials: DataFrame, max_examples: int = 1000
) -> dict[str, Automaton]:
    """Learn an automaton for each ``label`` from at most ``max_examples`` distinct ``credential`` values.

    Examples are sampled by hash and truncated to ``PIECE_LENGTH`` characters. Rows with a null or an empty value are
    ignored. The automata retain prefixes that many credentials share, but never a full credential.
    """
    example = substring(btrim("credential", lit("=.")), 1, PIECE_LENGTH).alias(
        "example"
    )
    examples = credentials.select("label", example).where(
        col("label").isNotNull() & (col("example") != "")
    )
    rank = row_number().over(
        Window.partitionBy("label").orderBy(xxhash64("example"), "example")
    )
    sample = (
        examples.distinct().withColumn("rank", rank).where(col("rank") <= max_examples)
    )
    examples_by_label = defaultdict(list)
    for label, text, _ in (
        sample.orderBy("rank").limit(MAX_FORMATS * max_examples + 1).collect()
    ):
        examples_by_label[label].append(text)
    if len(examples_by_label) > MAX_FORMATS:
        raise ValueError(f"credentials may have at most {MAX_FORMATS} different labels")
    return {
        label: infer_automaton(examples_by_label[label])
        for label in sorted(examples_by_label)
    }


def find_secrets(
    docs: DataFrame,
    formats: Mapping[str, Automaton] | None = None,
    min_bits: float = 16.0,
    text_column: str = "text",
    name: str = "secrets",
) -> DataFrame:
    """Add a column with the secrets in each document's full text, sorted by start and then in ``RULES`` order.

    A secret has a ``kind``, a ``start`` and an ``end`` in code points, the label of its most likely ``format``, and
    ``bits``, the log2 likelihood ratio of that format to the background model. Every rule match is reported. Any
    other token of 12 or more characters that scores at least ``min_bits`` is reported with the kind ``inferred``.
    A token that the rules match only partially must score at least ``min_bits`` more than the matched part.
    Use :func:`fareline.llm.spans.redact` to remove the secrets from the text.

    If ``formats`` is omitted, they are learned from the rule matches in ``docs``. If there are no formats, as for an
    empty table, only the rules apply and ``format`` and ``bits`` are null. A null or empty text has no secrets, and
    identical texts get identical results regardless of the other columns.
    """
    if formats is None:
        formats = learn_formats(extract_labelled_credentials(docs, text_column))
    scan_udf = make_text_udf(
        partial(_scan, dict(formats), _build_background_model(), min_bits),
        _SECRETS_SCHEMA,
    )
    return docs.withColumn(name, scan_udf(text_or_empty(text_column)))


def _build_background_model() -> Automaton:
    """Build a Markov model of words, numbers, names and paths, which unlike random keys rarely switch character class."""
    char_classes = (
        _SEPARATORS,
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
    )
    # Rows are the current class and columns the next, in the order above. A token starts in the separator state.
    transition_probs = np.array(
        [
            [0.15, 0.45, 0.20, 0.20],
            [0.07, 0.85, 0.06, 0.02],
            [0.07, 0.40, 0.51, 0.02],
            [0.14, 0.02, 0.02, 0.82],
        ]
    )
    end_prob = 0.06
    next_state = np.zeros((4, 128), np.intp)
    char_probs = np.full((4, 128), 1e-3)
    for class_idx, chars in enumerate(char_classes):
        next_state[:, list(chars.encode())] = class_idx
        char_probs[:, list(chars.encode())] = (
            (1 - end_prob) * transition_probs[:, [class_idx]] / len(chars)
        )
    return Automaton(next_state, np.log2(char_probs), np.log2(np.full(4, end_prob)))


def _find_rule_matches(texts: pa.Array) -> Iterator[tuple[int, str, re.Match]]:
    """Yield (text index, kind, match) for each rule match, prefiltering texts with Arrow's linear-time regex engine."""
    for kind, (pattern, min_length) in RULES.items():
        for text_idx in np.flatnonzero(
            pc.match_substring_regex(texts, pattern)
        ).tolist():
            for match in re.finditer(pattern, texts[text_idx].as_py(), re.ASCII):
                if len(match[1]) >= min_length:
                    yield text_idx, kind, match


def _find_candidates(
    characters: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of long runs of letters, digits and separators, excluding a sentence-ending period."""
    allowed = np.zeros(128, bool)
    allowed[list((string.ascii_letters + string.digits + _SEPARATORS).encode())] = True
    in_token = np.append(allowed.take(characters), False)
    continues_token = in_token.copy()
    continues_token[offsets] = False
    in_token[:-1] &= (characters != ord(".")) | continues_token[1:]
    continues_token[1:] &= in_token[1:] & in_token[:-1]
    starts = np.flatnonzero(in_token & ~continues_token)
    ends = np.flatnonzero(in_token[:-1] & ~continues_token[1:]) + 1
    long_enough = ends - starts >= MIN_CANDIDATE_LENGTH
    return starts[long_enough], ends[long_enough]


def _containment_mask(
    starts: np.ndarray,
    ends: np.ndarray,
    outer_starts: np.ndarray,
    outer_ends: np.ndarray,
) -> np.ndarray:
    """Return a mask of the spans that are fully contained in one of the outer spans."""
    order = np.argsort(outer_starts)
    running_max_end = np.maximum.accumulate(np.append(0, outer_ends[order]))
    return (
        running_max_end[np.searchsorted(outer_starts[order], starts, "right")] >= ends
    )


def _sum_overlapping_bits(
    starts: np.ndarray, ends: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    """For each span, sum the integer-truncated ``bits`` of all spans overlapping it. Spans must be sorted by start."""
    int_bits = bits.astype(np.int64)
    end_order = np.argsort(ends)
    started_bits = lengths_to_offsets(int_bits)[np.searchsorted(starts, ends)]
    return (
        started_bits
        - lengths_to_offsets(int_bits[end_order])[
            np.searchsorted(ends[end_order], starts, "right")
        ]
    )


def _scan(
    formats: dict[str, Automaton], ordinary: Automaton, min_bits: float, texts: pa.Array
) -> pa.Array:
    points, offsets = code_points(texts)
    characters = np.minimum(points, 127).astype(np.uint8)
    kinds = [*RULES, INFERRED]

    # One column per span: kind index, span start, secret start, and their shared end.
    rule_spans = [
        (
            kinds.index(kind),
            *(
                offsets[text_idx] + pos
                for pos in (match.start(), match.start(1), match.end())
            ),
        )
        for text_idx, kind, match in _find_rule_matches(texts)
    ]
    rule_spans = np.array(rule_spans, np.int64).reshape(-1, 4).T
    starts, ends = _find_candidates(characters, offsets)
    uncovered = ~_containment_mask(starts, ends, rule_spans[1], rule_spans[3])
    spans = np.hstack(
        [
            rule_spans,
            np.stack([np.full_like(starts, len(RULES)), starts, starts, ends])[
                :, uncovered
            ],
        ]
    )
    kind, starts, secret_starts, ends = spans.take(np.lexsort(spans[:2]), axis=1)

    best_format = np.zeros(len(kind), np.intp)
    bits = np.full(len(kind), np.nan)
    if formats:
        log_likelihoods = np.stack(
            [
                model.log_likelihoods(characters, secret_starts, ends)
                for model in formats.values()
            ]
        )
        best_format = log_likelihoods.argmax(axis=0)
        bits = log_likelihoods.max(axis=0) - ordinary.log_likelihoods(
            characters, secret_starts, ends
        )

    is_rule_match = kind < len(RULES)
    is_secret = is_rule_match | (
        bits - _sum_overlapping_bits(starts, ends, np.fmax(bits, 0) * is_rule_match)
        >= min_bits
    )
    text_starts = offsets[np.searchsorted(offsets, starts[is_secret], "right") - 1]
    fields = {
        "kind": pa.array(kinds).take(kind[is_secret]),
        "start": starts[is_secret] - text_starts,
        "end": ends[is_secret] - text_starts,
        "format": pa.array(list(formats) or [None], pa.string()).take(
            best_format[is_secret]
        ),
        "bits": pa.array(bits[is_secret].round(3), pa.float64(), from_pandas=True),
    }
    secrets = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(starts[is_secret], offsets), secrets
    )
