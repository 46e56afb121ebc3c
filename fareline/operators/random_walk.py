"""Stationary distribution (PageRank) of a random walk over a weighted graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from fareline.operators.joins import join_lookup
from fareline.operators.unions import union_all
from fareline.storage import materialize

_STEPS_PER_JOB = 8
_MAX_JOBS = 500
# The hub's self-loop keeps the walk aperiodic, so it cannot oscillate between the hub and the nodes.
_HUB_SELF_LOOP_PROBABILITY = 1 / 3


def compute_stationary_distribution(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return the stationary probability (``share``) of each ``node``.

    ``edges`` has one (source, target) row per observed transition. With probability ``damping`` the walk follows
    an outgoing edge. Otherwise, or from a dangling node, it teleports to a random node. Edges from or to unknown
    nodes are ignored.

    Power iteration runs until the L1 change of one step is below ``tolerance``. Teleports pass through a virtual
    hub node, so each step is just a join and a sum, and several steps run as one job.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    transitions = materialize(
        _transition_probabilities(nodes.select("node"), edges, damping), "chances"
    )
    ranks = transitions.filter(col("place.node").isNull()).selectExpr(
        "target AS place", "chance AS share"
    )
    for _ in range(_MAX_JOBS):
        for _ in range(_STEPS_PER_JOB):
            ranks = _power_iteration_step(ranks, transitions)
        ranks = materialize(ranks, "shares")
        node_ranks = ranks.filter(col("place.node").isNotNull())
        delta, total = node_ranks.agg(
            F.sum(F.abs(col("share") - col("earlier"))), F.sum("share")
        ).first()
        if total is None or delta < tolerance * total:
            return node_ranks.select(
                "place.node", (col("share") / (total or 1.0)).alias("share")
            )
    raise RuntimeError(
        "the walk has not settled; lower the damping or raise the tolerance"
    )


def _transition_probabilities(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return the transition probability (``chance``) from each ``place`` to each ``target``.

    Both endpoints are structs with a ``node`` field, which is null for the hub.
    """
    weighted_edges = edges.groupBy("source", "target").agg(count("*").alias("weight"))
    for endpoint in ("source", "target"):
        weighted_edges = join_lookup(
            weighted_edges, nodes.toDF(endpoint), endpoint, "left_semi"
        )
    weighted_edges = materialize(
        weighted_edges.withColumnRenamed("source", "node"), "flows"
    )
    out_weights = weighted_edges.groupBy("node").agg(F.sum("weight").alias("total"))
    node = col("node")
    hub = lit(None).cast(nodes.schema["node"].dataType)

    def build_transitions(
        df: DataFrame, source: Column, target: Column, probability: Column | float
    ) -> DataFrame:
        states = (
            struct(endpoint.cast(nodes.schema["node"].dataType).alias("node"))
            for endpoint in (source, target)
        )
        return df.select(*states, lit(probability)).toDF("place", "target", "chance")

    teleport_probability = when(col("total").isNull(), 1.0).otherwise(1 - damping)
    return union_all(
        [
            build_transitions(
                weighted_edges.join(out_weights, "node"),
                node,
                col("target"),
                damping * col("weight") / col("total"),
            ),
            build_transitions(
                nodes.join(out_weights, "node", "left"), node, hub, teleport_probability
            ),
            build_transitions(
                nodes,
                hub,
                node,
                (1 - _HUB_SELF_LOOP_PROBABILITY) / max(nodes.count(), 1),
            ),
            build_transitions(nodes.limit(1), hub, hub, _HUB_SELF_LOOP_PROBABILITY),
            # Zero-probability self-loops expose each node's previous rank for the convergence check.
            build_transitions(nodes, node, node, 0.0),
        ]
    )


def _power_iteration_step(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    by_target = join_lookup(ranks, transitions, "place", "inner").groupBy("target")
    previous_rank = when(col("place") == col("target"), col("share"))
    return by_target.agg(
        F.sum(col("share") * col("chance")), F.max(previous_rank)
    ).toDF("place", "share", "earlier")
