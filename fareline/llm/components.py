"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from fareline.llm.steps import materialize, prepare_for_skew_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), return each ``node`` with its ``component``, the smallest reachable node ID.

    The smallest node in each component is omitted. Each step is a per-node minimum with map-side aggregation,
    followed by a join that Spark can split, so no single task has to process all edges of a high-degree node.
    """
    links = edges.filter(col("a") != col("b"))
    links = links.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    while True:
        links = materialize(_small_star(_large_star(links)), "links")
        if _is_star_forest(links):
            return links.withColumnRenamed("parent", "component")


def with_component(df: DataFrame, components: DataFrame, node_column: str) -> DataFrame:
    """Add the ``component`` of each node in ``node_column``. An isolated node is its own component."""
    joined = df.join(
        components.withColumnRenamed("node", node_column), node_column, "left"
    )
    return joined.withColumn("component", coalesce("component", node_column))


def _min_parents(links: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        links.groupBy("node").agg(F.min("parent").alias("least"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    grandparents = _min_parents(links).withColumnRenamed("node", "parent")
    return links.join(grandparents, "parent", "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other smaller neighbours to its smallest neighbour."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    with_min_parent = links.join(_min_parents(links), "node")
    return with_min_parent.select(
        child.alias("node"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = links.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, is_child, is_parent)"
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.sum("is_child") + F.max("is_parent")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).count() == 0
