"""Encode text to token IDs and decode it back, using a byte-level BPE vocabulary in ``tokenizer.json`` format.

Each batch of texts is split into words, each distinct word is encoded once by :mod:`fareline.llm.merge_rounds`, and
its tokens are mapped back to every occurrence. Each task caches the words from recent batches. No shuffle is needed.

Word boundaries depend on Unicode tables that differ between libraries, so anything but a plain run of letters goes
through the vocabulary's own normalizer and pre-tokenizer via the ``tokenizers`` library; its encoder is never used.
"""

from __future__ import annotations

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from fareline.functions.names import column
from fareline.llm.arrays import lengths_to_offsets
from fareline.llm.merge_rounds import MergeTable
from fareline.llm.texts import (
    TextSegments,
    code_points,
    split_before,
    make_text_udf,
    text_or_empty,
    utf8_bytes,
)

REMEMBERED_BYTES = 12 << 20
# Pre-tokenizer pattern for vocabularies that drop whitespace and use an end-of-word suffix.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin and Cyrillic letters that remain a single letter after NFC normalization and lowercasing.
_PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įĲ-žЀ-џ"
_SPACE, _LETTER, _ASCII_OTHER, _OTHER = range(4)
_MAX_WHITESPACE_CODE_POINT = 0x3000


class Vocabulary:
    """A byte-level BPE vocabulary that marks word boundaries with a leading space or an end-of-word suffix."""

    def __init__(self, tokenizer_file: str) -> None:
        spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        model = spec["model"]
        self._lowers, self._drops_space = _parse_word_rules(spec)
        self._decodes_bytes = spec["decoder"] is not None
        self._rules = json.dumps(
            spec | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        )
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        token_to_id = model["vocab"]
        byte_chars = _bytes_to_unicode()
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = np.array(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ]
        ).reshape(-1, 3)
        self._merges = MergeTable(merges, max(map(len, token_to_id)))
        self._inner_ids = np.array([token_to_id[char] for char in byte_chars])
        self._final_ids = np.array(
            [
                token_to_id[char + (model["end_of_word_suffix"] or "")]
                for char in byte_chars
            ]
        )
        self._letter_bytes = {ord(char): byte for byte, char in enumerate(byte_chars)}

        to_bytes = self._to_bytes if self._decodes_bytes else str.encode
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )
        self._remembered = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text. Added tokens are recognized, but none are prepended or appended."""
        chunks = self._cut(texts)
        ids = self._recall(chunks.distinct).take(chunks.codes)
        return pa.ListArray.from_arrays(ids.offsets.take(chunks.offsets), ids.values)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of IDs to text. If the vocabulary has no decoder, join the tokens with spaces."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        # Map out-of-range IDs to the last entry, a null sentinel.
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids >= len(self._spellings)),
            len(self._spellings) - 1,
            flat_ids,
        )
        in_vocab = self._spellings.is_valid().to_numpy(zero_copy_only=False)[flat_ids]
        offsets = lengths_to_offsets(in_vocab)[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        tokens = pa.ListArray.from_arrays(
            offsets, self._spellings.take(flat_ids[in_vocab])
        )
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and decode each text, returning a struct of ``ids`` and ``decoded``."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Return IDs for distinct chunks, encoding only cache misses. On overflow, reset the cache to these chunks."""
        cached_chunks, cached_ids = self._remembered
        cache_indices = pc.index_in(chunks, cached_chunks).fill_null(-1).to_numpy()
        is_miss = cache_indices < 0
        misses = chunks.filter(is_miss)
        cached_chunks = pa.concat_arrays([cached_chunks, misses])
        cached_ids = pa.concat_arrays([cached_ids, self._merge(misses)])
        ids = cached_ids.take(
            np.where(
                is_miss,
                len(cached_chunks) - len(misses) + np.cumsum(is_miss) - 1,
                cache_indices,
            )
        )
        self._remembered = (
            (cached_chunks, cached_ids)
            if cached_chunks.nbytes + cached_ids.nbytes <= REMEMBERED_BYTES
            else (chunks, ids)
        )
        return ids

    def _merge(self, chunks: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(
            chunks, f"^ ?[{_PLAIN_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        words = chunks.filter(is_plain)
        words = pc.utf8_lower(words) if self._lowers else words
        words = pc.ascii_ltrim(words, " ") if self._drops_space else words
        split_chunks = [
            self._split(chunk) for chunk in chunks.filter(~is_plain).to_pylist()
        ]

        # Represent each added token as a single-symbol word so that it is never merged.
        other_words = [word for chunk in split_chunks for word in chunk]
        added_ids = {
            len(words) + i: word
            for i, word in enumerate(other_words)
            if isinstance(word, int)
        }
        other_words = pa.array(
            [b" " if isinstance(word, int) else word for word in other_words],
            pa.binary(),
        )
        data, offsets = utf8_bytes(
            pa.concat_arrays([words.cast(pa.binary()), other_words])
        )
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        symbols[offsets[list(added_ids)]] = list(added_ids.values())
        tokens, offsets = self._merges.apply(symbols, offsets)

        offsets = offsets[
            lengths_to_offsets(
                np.array(
                    [1] * len(words) + [len(chunk) for chunk in split_chunks], np.int64
                )
            )
        ]
        input_order = (
            np.where(is_plain, np.cumsum(is_plain), len(words) + np.cumsum(~is_plain))
            - 1
        )
        return pa.ListArray.from_arrays(offsets, tokens).take(input_order)

    def _cut(self, texts: pa.Array) -> TextSegments:
        """Split at guaranteed word boundaries: where ASCII whitespace starts or an ASCII non-letter follows a letter."""
        codepoints, _ = code_points(texts)
        classes = self._classes.take(codepoints, mode="clip")
        prev_classes = np.roll(classes, 1)
        is_boundary = (
            (classes == _SPACE)
            & (prev_classes != _SPACE)
            & ((codepoints == 32) | (codepoints < 14))
        ) | ((classes == _ASCII_OTHER) & (prev_classes == _LETTER))
        batch_text = str(utf8_bytes(texts)[0], "utf-8")
        if any(token in batch_text for token in self._added):
            for match in re.finditer(f"(?={self._added_pattern.pattern})", batch_text):
                is_boundary[match.start(1) + 1 : match.end(1)] = False
        return split_before(texts, is_boundary)

    def _split(self, chunk: str) -> list[bytes | int]:
        """Normalize and pre-tokenize arbitrary text, returning words as bytes and added tokens as IDs."""
        normalize, pre_tokenize = self._word_splitter
        words: list[bytes | int] = []
        for i, part in enumerate(self._added_pattern.split(chunk)):
            if i % 2:
                words.append(self._added[part])
            else:
                words += [
                    self._to_bytes(word)
                    for word, _ in pre_tokenize(normalize(part))
                    if word
                ]
        return words

    def _to_bytes(self, chars: str) -> bytes:
        return chars.translate(self._letter_bytes).encode("latin-1")

    @cached_property
    def _word_splitter(self):
        tokenizer = Tokenizer.from_str(self._rules)
        return (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        ), tokenizer.pre_tokenizer.pre_tokenize_str

    @cached_property
    def _classes(self) -> np.ndarray:
        """Character class by code point. The final entry covers all code points above the highest whitespace one."""
        characters = "".join(map(chr, range(_MAX_WHITESPACE_CODE_POINT + 2)))
        classes = np.full(len(characters), _OTHER, np.uint8)
        for char_class, pattern in (
            (_ASCII_OTHER, r"[\x00-\x7f]"),
            (_LETTER, f"[{_PLAIN_LETTERS}]"),
            (_SPACE, r"\s"),
        ):
            classes[[match.start() for match in re.finditer(pattern, characters)]] = (
                char_class
            )
        return classes


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    name: str = "ids",
) -> DataFrame:
    """Add a column of token IDs for each text, without truncation or padding.

    Null or empty text yields an empty array. Rows are encoded independently, regardless of the other columns.
    """
    return docs.withColumn(
        name, make_text_udf(vocabulary.encode, "ARRAY<INT>")(text_or_empty(text_column))
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "ids",
    name: str = "decoded",
) -> DataFrame:
    """Add the decoded text, including added tokens. Null and unknown IDs are skipped; a null array yields empty text."""
    return df.withColumn(
        name,
        arrow_udf(lambda ids: vocabulary.decode(ids), "STRING")(column(ids_column)),
    )


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    name: str = "tokens",
) -> DataFrame:
    """Add a struct of ``ids`` and ``decoded``, combining :func:`encode` and :func:`decode` in a single Python UDF."""
    round_trip_udf = make_text_udf(
        vocabulary.round_trip, "ids ARRAY<INT>, decoded STRING"
    )
    return docs.withColumn(name, round_trip_udf(text_or_empty(text_column)))


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    fallback_codepoints = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(fallback_codepoints)
        )
        for byte in range(256)
    ]


def _parse_word_rules(spec: dict) -> tuple[bool, bool]:
    """Return whether words are lowercased and whether leading spaces are dropped. Raise on unsupported configs."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    normalizers = get_steps(spec["normalizer"], "normalizers")
    pre_tokenizers = get_steps(spec["pre_tokenizer"], "pretokenizers")
    regex_split = {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    drops_space = pre_tokenizers[:-1] == [regex_split]
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    supported_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        collapse_whitespace,
    ]
    byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": not drops_space,
    }
    if not (
        spec["model"]["type"] == "BPE"
        and not any(
            spec["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and all(step in supported_normalizers for step in normalizers)
        and len(pre_tokenizers) == 1 + drops_space
        and byte_level.items() <= pre_tokenizers[-1].items()
        and (spec["decoder"] or byte_level)["type"] == "ByteLevel"
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
        and not (
            normalizers and any(token["normalized"] for token in spec["added_tokens"])
        )
    ):
        raise ValueError(
            "only byte-level BPE vocabularies with the usual rules for words are supported"
        )
    return {"type": "Lowercase"} in normalizers, drops_space
