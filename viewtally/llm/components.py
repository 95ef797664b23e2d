"""Duplicate clustering: collapse exact duplicates into nodes, then find connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
)

from viewtally.llm.joins import skew_join_groups
from viewtally.workspace import materialize


def collapse_exact_duplicates(df: DataFrame, *shared_cols: str) -> DataFrame:
    """Materialize one row per non-null ``fingerprint``, keeping the duplicates' ``shared_cols``.

    Each row has a unique long ``node`` id, the group's row count as ``size``, and its minimum
    ``key``.
    """
    by_fingerprint = df.filter(col("fingerprint").isNotNull()).groupBy("fingerprint")
    nodes = by_fingerprint.agg(
        F.min("key").alias("key"),
        count("*").alias("size"),
        *(any_value(name).alias(name) for name in shared_cols),
    )
    return materialize(nodes.withColumn("node", monotonically_increasing_id()))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node id in its ``component``.

    Input edges connect ``node`` and ``other``. Nodes with only self-loops are omitted. Large-star
    and small-star steps alternate (Kiveris et al., "Connected Components in MapReduce and Beyond")
    until every component is a star. Neither step increases the edge count or collects a node's
    neighbours, and each iteration is materialized.
    """
    endpoint_cols = ("node", "other")
    directed_edges = input_edges.select(
        greatest(*endpoint_cols).alias("child"), least(*endpoint_cols).alias("parent")
    )
    edges = materialize(directed_edges.filter("child != parent").distinct())
    while True:
        node_stats = materialize(_neighbour_stats(edges))
        if node_stats.filter("parents > 1 OR (parents = 1 AND children > 0)").isEmpty():
            return node_stats.select(
                "node", coalesce("lowest", "node").alias("component")
            )
        edges = materialize(_small_star(_large_star(edges, node_stats)))


def with_representatives(
    df: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Add ``keeper``, ``component_id`` and ``kept``, based on each component's minimum key.

    ``nodes`` comes from ``collapse_exact_duplicates(df)``. Extra columns in ``components`` are
    passed through. ``copies`` counts the rows with the same fingerprint; a row with a null
    fingerprint forms its own component.
    """
    labelled_nodes = nodes.select("node", "fingerprint", "key", "size").join(
        components, "node", "left"
    )
    duplicate_nodes = materialize(
        labelled_nodes.filter("size > 1 OR component IS NOT NULL")
    )
    duplicate_nodes = duplicate_nodes.withColumn(
        "component", coalesce("component", "node")
    )
    representatives = duplicate_nodes.groupBy("component").agg(
        F.min("key").alias("keeper"), count("*").alias("size")
    )
    assignments = skew_join_groups(
        duplicate_nodes, materialize(representatives), "component", "node"
    )
    assignments = assignments.withColumn("copies", col("size")).drop(
        "component", "node", "key"
    )
    representative_key = coalesce("keeper", "key")
    # Keep null fingerprints out of the join, where they would all land in one partition.
    has_fingerprint = col("fingerprint").isNotNull()
    joined = skew_join_groups(
        df.filter(has_fingerprint),
        materialize(assignments),
        "fingerprint",
        "key",
        "left",
    )
    return joined.unionByName(
        df.filter(~has_fingerprint), allowMissingColumns=True
    ).withColumns(
        {
            "copies": coalesce("copies", lit(1)),
            "keeper": representative_key,
            "component_id": representative_key["id"],
            "kept": col("key.id").eqNullSafe(representative_key["id"]),
        }
    )


def _neighbour_stats(edges: DataFrame) -> DataFrame:
    """Count each node's smaller and larger neighbours, and find its minimum smaller neighbour."""
    as_child = edges.select(col("child").alias("node"), "parent")
    as_parent = edges.select(col("parent").alias("node"))
    endpoints = as_child.unionByName(as_parent, allowMissingColumns=True)
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("lowest"),
        count("parent").alias("parents"),
        count_if(isnull("parent")).alias("children"),
    )


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum smaller neighbour, if it has one."""
    internal_nodes = node_stats.filter("parents > 0 AND children > 0")
    parent_updates = internal_nodes.selectExpr(
        "node AS parent", "lowest", "children AS size"
    )
    joined = skew_join_groups(edges, parent_updates, "parent", "child", "left")
    return joined.select("child", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_parents = edges.groupBy("child").agg(
        F.min("parent").alias("lowest"), count("*").alias("size")
    )
    joined = skew_join_groups(edges, materialize(min_parents), "child", "parent")
    new_edges = joined.selectExpr(
        "IF(parent = lowest, child, parent) AS child", "lowest AS parent"
    )
    return new_edges.distinct()
