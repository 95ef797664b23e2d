"""Near-duplicate vector detection using an inverted multi-index and exact cosine verification."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    expr,
    forall,
    lit,
    posexplode,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from viewtally.llm.batches import sliced_udf
from viewtally.llm.columns import row_key
from viewtally.llm.components import (
    collapse_exact_duplicates,
    connected_components,
    with_representatives,
)
from viewtally.llm.joins import skew_join_groups
from viewtally.llm.multi_index import COMPARED_ROWS, MultiIndex, normalize_rows
from viewtally.llm.tiles import local_roots, assign_block_pairs
from viewtally.workspace import materialize

_MIN_CENTROIDS = 4
_SAMPLED_PER_CENTROID = 16


@dataclass(frozen=True)
class CosineSearch:
    """Similarity threshold and index settings for near-duplicate search.

    Vectors are linked when their cosine similarity is at least ``threshold``. ``recall`` is the
    target recall for pairs exactly at the threshold; more similar pairs have higher recall. The
    grid is sized so that a cell holds about ``cell_rows`` vectors of the largest label. The index
    is fitted on at most ``sample_rows`` vectors, with 16 or more per centroid. Each task compares
    two blocks of about ``block_rows`` vectors.
    """

    threshold: float = 0.93
    recall: float = 0.99
    cell_rows: int = 128
    sample_rows: int = 65_536
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall <= 1):
            raise ValueError(
                "threshold must be between 0 and 1, and recall above 0 and up to 1"
            )


def near_duplicate_vectors(
    vectors: DataFrame,
    config: CosineSearch = CosineSearch(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
) -> DataFrame:
    """Cluster near duplicates, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Vectors are compared only if they have the same dimension and, if ``label_col`` is set, the
    same non-null label. A vector that is null, empty or zero, or has a null or non-finite element,
    is never linked. ``n_links`` counts the other directly linked rows, including exact duplicates.
    ``component_id`` is the minimum id in the row's connected component, and rows with that id are
    ``kept``; it is null only if the component has no non-null id. Other columns are ignored.

    Exact duplicates are collapsed first. Each remaining vector is indexed and compared with the
    members of the cells it probes. Links are counted locally, without materializing the pairs.
    """
    fingerprinted = _fingerprint_vectors(vectors, id_col, vector_col, label_col)
    nodes = collapse_exact_duplicates(fingerprinted, "space", "vector")
    index = _fit_index(nodes, config)
    probe_cells = _assign_cells(nodes, index).alias("cells")
    indexed_nodes = materialize(
        nodes.select("node", "size", "space", "vector", probe_cells)
    )
    edges = materialize(
        _cell_links(indexed_nodes, index, config).unionByName(
            _dense_cluster_links(indexed_nodes, index)
        )
    )

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(edges).join(link_counts, "node")
    return with_representatives(
        fingerprinted.select("key", "fingerprint"), nodes, components
    ).select(
        col("key.id").alias(id_col),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        "component_id",
        "kept",
    )


def measure_recall(
    vectors: DataFrame,
    dedup_result: DataFrame,
    config: CosineSearch = CosineSearch(),
    *,
    queries: int = 1000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
) -> float:
    """Estimate the fraction of true links counted in ``dedup_result``; return 1 if there are none.

    Up to ``queries`` vectors are sampled by hash and compared with all vectors by brute force. Ids
    must be unique because they are the join key between the two DataFrames.
    """
    valid_vectors = _fingerprint_vectors(vectors, id_col, vector_col, label_col).filter(
        "fingerprint IS NOT NULL"
    )
    valid_vectors = valid_vectors.select(
        col("key.id").alias("id"), xxhash64("space").alias("space"), "vector"
    )
    is_sampled = (
        shiftrightunsigned(xxhash64("id"), 11) / float(2**53) * valid_vectors.count()
        < queries
    )
    link_counts = dedup_result.select(col(id_col).alias("id"), "n_links")
    sample = (
        valid_vectors.filter(is_sampled)
        .join(link_counts, "id")
        .limit(queries)
        .toArrow()
    )

    def count_matches(candidates: pa.Array, spaces: pa.Array) -> pa.Array:
        counts = np.zeros(len(candidates), np.int64)
        for space in np.intersect1d(spaces, sample["space"]):
            query_vectors = sample["vector"].filter(
                np.asarray(sample["space"]) == space
            )
            in_space = np.asarray(spaces) == space
            dimensions = len(query_vectors[0])
            unit_vectors = _to_unit_matrix(candidates.filter(in_space), dimensions)
            for query in _to_unit_matrix(query_vectors, dimensions):
                counts[in_space] += unit_vectors @ query >= config.threshold
        return pa.array(counts)

    (match_count,) = valid_vectors.select(
        F.sum(sliced_udf(count_matches, pa.int64())("vector", "space"))
    ).first()
    true_links = (match_count or 0) - len(sample)
    return pc.sum(sample["n_links"]).as_py() / true_links if true_links else 1.0


def _fingerprint_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> DataFrame:
    """Compute each vector's key, comparison ``space`` and fingerprint (null if invalid)."""
    vector = col(vector_col)
    label = col(label_col) if label_col else lit(0)
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    space = struct(label.alias("label"), size(vector).alias("dimensions"))
    hash_parts = [
        xxhash64(lit(name), space, vector).alias(name) for name in ("high", "low")
    ]
    return vectors.select(
        row_key(col(id_col), vector).alias("key"),
        when(is_valid, struct(*hash_parts)).alias("fingerprint"),
        space.alias("space"),
        vector.alias("vector"),
    )


def _fit_index(nodes: DataFrame, config: CosineSearch) -> MultiIndex:
    """Fit the index on a bounded sample of the vectors with the most common dimension."""
    by_dimension = nodes.groupBy("space").count().groupBy("space.dimensions")
    dimension_counts = by_dimension.agg(F.sum("count").alias("total"), F.max("count"))
    most_common = dimension_counts.orderBy(desc("total"), "dimensions").first()
    if most_common is None:
        return MultiIndex.fit(np.eye(2), 1, config.threshold, config.recall)
    dimensions, total, max_label_count = most_common
    target_centroids = math.ceil(math.sqrt(max_label_count / config.cell_rows))
    num_centroids = max(
        _MIN_CENTROIDS,
        min(target_centroids, config.sample_rows // _SAMPLED_PER_CENTROID),
    )
    sample_size = min(
        config.sample_rows,
        max(2 * COMPARED_ROWS, 4 * _SAMPLED_PER_CENTROID * num_centroids),
    )
    # Downsample by hash first so that each task does not send a full sample of its own.
    sample_fraction = (2 * sample_size + COMPARED_ROWS) / total
    is_sampled = (
        shiftrightunsigned("fingerprint.low", 11) / float(2**53) < sample_fraction
    )
    candidates = nodes.filter((col("space.dimensions") == dimensions) & is_sampled)
    sample = (
        candidates.orderBy("fingerprint")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    return MultiIndex.fit(
        _to_unit_matrix(sample, dimensions),
        num_centroids,
        config.threshold,
        config.recall,
    )


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return normalize_rows(
        np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), dimensions)
    )


def _assign_cells(nodes: DataFrame, index: MultiIndex) -> Column:
    """Return the cells to probe for each vector.

    Vectors whose dimension differs from the index's share one fallback cell, so none are missed.
    """
    broadcast_index = nodes.sparkSession.sparkContext.broadcast(index)
    cells_type = pa.list_(pa.int64())

    def find_cells(vectors: pa.Array) -> pa.Array:
        dimensions = broadcast_index.value.dimensions
        indexable_mask = np.asarray(pc.list_value_length(vectors)) == dimensions
        probe_lists = broadcast_index.value.itineraries(
            _to_unit_matrix(vectors.filter(indexable_mask), dimensions)
        )
        return pa.array(
            [
                next(probe_lists) if is_indexable else [0]
                for is_indexable in indexable_mask
            ],
            cells_type,
        )

    return sliced_udf(find_cells, cells_type)("vector")


def _cell_links(
    indexed_nodes: DataFrame, index: MultiIndex, config: CosineSearch
) -> DataFrame:
    """Return each linked ``node`` per tile, with its link count and local root as ``other``."""
    exploded = indexed_nodes.select("*", posexplode("cells").alias("stop", "cell"))
    is_member = col("stop") == 0
    is_dense_cluster = col("cell") >= index.grid_cells
    # In a grid cell, members must be compared with every vector that probes it. In a dense cluster,
    # only non-members need that full comparison.
    probes = exploded.select(
        struct("space", "cell").alias("group"),
        "node",
        "size",
        "vector",
        is_member.alias("resident"),
        (is_member != is_dense_cluster).alias("loose"),
    )
    cell_stats = probes.groupBy("group").agg(
        count("*").alias("size"),
        bool_or("resident").alias("inhabited"),
        ceil(count_if("loose") / config.block_rows).alias("loose_blocks"),
        ceil(count_if(~col("loose")) / config.block_rows).alias("other_blocks"),
    )
    cell_stats = materialize(
        cell_stats.filter("inhabited AND size > 1 AND loose_blocks > 0")
    )
    candidates = skew_join_groups(probes, cell_stats, "group", "node")
    tiled = assign_block_pairs(
        candidates, col("loose"), col("loose_blocks"), col("other_blocks")
    )
    has_members = expr(f"group.cell < {index.grid_cells} OR tile.high >= loose_blocks")
    side_exprs = ["block = tile.low AS low", "block = tile.high AS high"]
    tiled = tiled.filter(has_members).selectExpr(
        "group", "tile", "node", "size", "vector", *side_exprs
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, config.threshold)

    tiles = tiled.groupBy("group", "tile")
    return tiles.applyInArrow(verify_tile, "node long, other long, links long")


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare the tile's low and high blocks by exact cosine. They may be the same block."""
    vectors = _to_unit_matrix(tile["vector"], len(tile["vector"][0]))
    low, high = (np.flatnonzero(tile[side].to_numpy()) for side in ("low", "high"))
    left, right = np.nonzero(vectors[low] @ vectors[high].T >= threshold)
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[low[left], high[right]] = adjacency[high[right], low[left]] = True
    np.fill_diagonal(adjacency, False)
    has_links = adjacency.any(axis=1)
    adjacency = adjacency[has_links][:, has_links]
    nodes = tile["node"].to_numpy()[has_links]
    row_counts = tile["size"].to_numpy()[has_links]
    roots = local_roots(nodes, lambda i, candidates: adjacency[i, candidates])
    return pa.table({"node": nodes, "other": roots, "links": adjacency @ row_counts})


def _dense_cluster_links(indexed_nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Count links within dense clusters. Members form a clique, so no comparisons are needed."""
    primary_cell = col("cells")[0]
    members = indexed_nodes.filter(primary_cell >= index.grid_cells).select(
        struct("space", primary_cell.alias("cell")).alias("group"), "node", "size"
    )
    cluster_stats = members.groupBy("group").agg(
        F.min("node").alias("other"),
        F.sum("size").alias("total"),
        count("*").alias("size"),
    )
    joined = skew_join_groups(members, materialize(cluster_stats), "group", "node")
    return joined.selectExpr("node", "other", "total - size AS links")
