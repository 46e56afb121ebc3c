"""Tests for connected components and shared postings, which the similarity joins are built on."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from fareline.llm import postings, steps
from fareline.llm.components import connected_components
from fareline.llm.postings import shared_postings
from fareline.operators.frames import create_literal_df
from tests.llm.corpus import collect_by_id, find_connected_components, documents
from tests.support import collect_rows


def test_labels_chains_stars_and_loops_with_min_node(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(100, 200)),
        (7_000, 7_000),
    ]
    edges += [
        (rng.randrange(1000, 1080), rng.randrange(1000, 1080)) for _ in range(50)
    ] * 2
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(create_literal_df(spark, edges, "a LONG, b LONG"))
    assert collect_by_id(result, "component", "node") == {
        node: root for node, root in expected.items() if node != root
    }


def test_shared_postings_counts_hot_and_rare_keys(spark, monkeypatch):
    def extract_postings(texts):
        keys = [text.split() for text in texts.to_pylist()]
        entries = [
            (row, int(key), pos)
            for row, doc_keys in enumerate(keys)
            for pos, key in enumerate(doc_keys)
        ]
        return np.array(entries, np.int64).reshape(-1, 3).T

    monkeypatch.setattr(steps, "SHARD_ROWS", 400)
    rows = [(doc, f"{10_000 + doc} -1 {doc // 2} {10_000 + doc}") for doc in range(600)]
    index = defaultdict(list)
    for doc, _ in rows:
        index[-1].append((doc, 1))
        index[doc // 2].append((doc, 2))
    expected = [
        (doc, key, pos, len(entries), *entries[0])
        for key, entries in index.items()
        for doc, pos in entries
    ]
    assert collect_rows(
        shared_postings(documents(spark, rows + rows[:5]), extract_postings, 2400)
    ) == sorted(expected)


def test_postings_serialization_round_trips_across_sizes_and_chunks():
    matrix = np.random.default_rng(1).integers(-(2**63), 2**63, (3, 50))
    blobs = postings._serialize_postings(matrix, np.array([0, 1, 2, 30, 31, 50]))
    assert blobs[2].as_py() == matrix[:, 2:30].tobytes()
    assert (
        postings._deserialize_postings(
            pa.chunked_array([blobs[:3], blobs[3:3], blobs[3:]])
        )
        == matrix
    ).all()
    assert len(postings._serialize_postings(matrix[:, :0], np.array([0]))) == 0
