"""Tests for a random walk's stationary distribution against pure-Python power iteration."""

import pytest

from fareline.operators.frames import create_literal_df
from fareline.operators.random_walk import compute_stationary_distribution

NODES = (1, 2, 3, 4)
EDGES = [(1, 2), (1, 2), (1, 3), (2, 2), (2, 1), (3, 99), (99, 1), (None, 2)]


def compute_expected_shares(damping):
    shares = dict.fromkeys(NODES, 1 / len(NODES))
    for _ in range(200):
        next_shares = dict.fromkeys(NODES, 0.0)
        for node, share in shares.items():
            targets = [
                target for source, target in EDGES if source == node and target in NODES
            ] or NODES
            for destinations, probability in ((targets, damping), (NODES, 1 - damping)):
                for target in destinations:
                    next_shares[target] += share * probability / len(destinations)
        shares = next_shares
    return shares


@pytest.mark.parametrize("damping", [0.85, 0.3])
def test_stationary_distribution_matches_power_iteration(spark, damping):
    nodes_df = create_literal_df(spark, zip(NODES), "node INT")
    edges_df = create_literal_df(spark, EDGES, "source INT, target INT")
    shares_df = compute_stationary_distribution(
        nodes_df, edges_df, damping, tolerance=1e-12
    )
    assert dict(shares_df.collect()) == pytest.approx(
        compute_expected_shares(damping), abs=1e-12
    )
