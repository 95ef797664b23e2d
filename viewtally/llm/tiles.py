"""Similarity matching within groups of any size, in bounded tasks and without enumerating pairs.

Each group is hash-partitioned into blocks. A tile is one or two blocks that a task compares in
memory. It emits at most one edge per member, which is sufficient for connected components.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from viewtally.llm.components import connected_components
from viewtally.llm.joins import skew_join_groups
from viewtally.workspace import materialize

# Returns a mask of the candidates that match a given member. Both are row indices into a tile.
Similar = Callable[[int, np.ndarray], np.ndarray]
Matcher = Callable[[list[bytes]], Similar]

# Branching factor of the tree formed by a group's blocks.
_BRANCHES = 16

# A group is replicated once per block of outliers (members outside its largest component).
# A group with more outlier blocks than this is considered fragmented.
MAX_STRAY_BLOCKS = 16


def assign_block_pairs(
    members: DataFrame, is_outlier: Column, outlier_blocks: Column, other_blocks: Column
) -> DataFrame:
    """Replicate members to tiles so that each outlier is paired once with every block in its group.

    Non-outliers need not be compared with each other. Adds the member's ``block`` and a ``tile``
    struct of its ``low`` and ``high`` block ids, where ``low`` is always an outlier block.
    """
    block = when(is_outlier, _assign_block(outlier_blocks)).otherwise(
        outlier_blocks + _assign_block(other_blocks)
    )
    paired_blocks = sequence(
        lit(0), outlier_blocks + when(is_outlier, other_blocks).otherwise(0) - 1
    )
    replicated = members.withColumn("block", block).withColumn(
        "tile", explode(paired_blocks)
    )
    block_cols = ("block", "tile")
    return replicated.withColumn(
        "tile",
        struct(least(*block_cols).alias("low"), greatest(*block_cols).alias("high")),
    )


def local_roots(nodes: np.ndarray, is_similar: Similar) -> np.ndarray:
    """Return the smallest node id reachable from each member within a tile.

    The breadth-first search compares each member only with unvisited ones, so a tile of
    near-duplicates takes linear time.
    """
    roots = nodes.copy()
    unvisited = np.argsort(nodes)
    while len(unvisited) > 1:
        component = [unvisited[0]]
        unvisited = unvisited[1:]
        for member in component:
            if not len(unvisited):
                break
            is_match = is_similar(member, unvisited)
            component.extend(unvisited[is_match])
            unvisited = unvisited[~is_match]
        roots[component] = nodes[component[0]]
    return roots


def link_within_groups(
    members: DataFrame,
    matcher: Matcher,
    link_fragmented: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute the connected components of all matching node pairs that share a group.

    ``members`` is a materialized table of ``group``, the number of ``blocks`` that the group needs,
    a ``node`` and its binary ``payload`` for the matcher.

    The first pass compares each block with itself and with a sample of its child blocks, which
    connects a group of near-duplicates in linear time. The second pass compares the outliers
    (members outside their group's largest component) with the whole group, so no link is missed.

    The second pass is quadratic for a fragmented group. If ``link_fragmented`` is given, it
    receives those groups' members instead, with a node of the largest component in ``largest``,
    and the pairs it returns are added as edges.
    """
    components = connected_components(_star_edges(_assign_tree_tiles(members), matcher))
    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return components

    def with_component(df: DataFrame) -> DataFrame:
        joined = df.join(components, "node", "left")
        return joined.withColumn("component", coalesce("component", "node"))

    unresolved_groups = materialize(
        _unresolved_groups(with_component(multi_block_members))
    )
    if unresolved_groups.isEmpty():
        return components
    candidates = with_component(
        skew_join_groups(multi_block_members, unresolved_groups, "group", "node")
    )
    is_fragmented = col("stray_blocks") > MAX_STRAY_BLOCKS
    if link_fragmented is None or unresolved_groups.filter(is_fragmented).isEmpty():
        edges = _cross_component_edges(candidates, matcher)
    else:
        edges = _cross_component_edges(
            candidates.filter(~is_fragmented), matcher
        ).union(link_fragmented(candidates.filter(is_fragmented)))
    cross_edges = materialize(edges)
    if cross_edges.isEmpty():
        return components
    return connected_components(cross_edges.union(components))


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("group", "node"), n_blocks)


def _assign_tree_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to its block's tile, and one in ``_BRANCHES`` to the parent tile too.

    A group's hub, the node whose id equals the group id, is replicated to all of the group's tiles.
    """
    block = _assign_block(col("blocks"))
    is_sampled = (block > 0) & (pmod(F.hash("node", "group"), lit(_BRANCHES)) == 0)
    tiles = (
        when(col("node") == col("group"), sequence(lit(0), col("blocks") - 1))
        .when(is_sampled, array(block, floor((block - 1) / _BRANCHES)))
        .otherwise(array(block))
    )
    return members.withColumn("tile", explode(tiles))


def _unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the groups that span multiple components.

    Each row has the group's largest component and the block counts for outliers and other members.
    """
    component_sizes = members.groupBy("group", "blocks", "component").count()
    group_stats = component_sizes.groupBy("group", "blocks").agg(
        F.sum("count").alias("size"),
        F.max("count").alias("most"),
        max_by("component", "count").alias("largest"),
    )
    return group_stats.filter("most < size").selectExpr(
        "group",
        "size",
        "largest",
        "ceil((size - most) / size * blocks) AS stray_blocks",
        "ceil(most / size * blocks) AS other_blocks",
    )


def _cross_component_edges(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Find edges between components by comparing every outlier with its whole group."""
    is_outlier = col("component") != col("largest")
    tiled = assign_block_pairs(
        members, is_outlier, col("stray_blocks"), col("other_blocks")
    )
    return _star_edges(tiled.withColumn("node", col("component")), matcher)


def _star_edges(tiled: DataFrame, matcher: Matcher) -> DataFrame:
    def link_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        roots = local_roots(nodes, matcher(tile["payload"].to_pylist()))
        is_non_root = roots != nodes
        return pa.table({"node": nodes[is_non_root], "other": roots[is_non_root]})

    tiles = tiled.select("group", "tile", "node", "payload").groupBy("group", "tile")
    return tiles.applyInArrow(link_tile, "node long, other long")
