"""Small test corpora and helpers. All words and texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fareline.operators.frames import create_literal_df
from fareline.sources.datasets import table_path

DOCUMENT_COLUMNS = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "one two three",
    "ONE  two\nthree ",
    "Éa éa \u00a0 \u2003 x\x1cy\x85z",
    "\ufeff😀 日本語のテキスト 👩\u200d👩\u200d👧 e\u0301 İstanbul ΟΔΟΣ ẞ ǅ",
    "nul\x00byte ▁mark <s> </s> <unk> <0x41>",
    "it's 'tis we'RE ''ll !'s 1234 ½ x²",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endof",
    "   three leading, four trailing    ",
]


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random lowercase words that are distinct with high probability."""
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 9)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + num_removed] = generate_random_words(rng, num_added)
    return words


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return create_literal_df(spark, rows, "doc_id LONG, text STRING")


def add_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, each set to the literal "extra"."""
    return df.withColumns(dict.fromkeys(column_names, lit("extra")))


def collect_by_id(df: DataFrame, column_name: str, key: str = "doc_id") -> dict:
    """Collect one column into a dict keyed by the ``key`` column."""
    return {
        row[key]: row[column_name]
        for row in df.select(key, column_name).toArrow().to_pylist()
    }


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a generated table as a list of dicts."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of ``text``."""
    return hashlib.sha256(text.encode()).hexdigest()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
