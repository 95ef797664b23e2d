"""Iterative algorithms on title graphs, with state checkpointed to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from viewtally.operators.skew import salted_lookup_join, shuffle_partition_count
from viewtally.workspace import cached, materialize

_STEPS_PER_CHECKPOINT = 6

# Target number of a node's outgoing edges per salt bucket.
EDGES_PER_LANE = 10_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``root``, the smallest node connected to it by ``edges`` (``a, b``).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which collapse even a long chain in a logarithmic number of steps.
    """
    oriented = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    links = materialize(oriented.filter("node != root").distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    return nodes.join(links, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(expr("min(root) AS smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "root")
    joined = salted_lookup_join(links, {"root": min_neighbours})
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        salted_lookup_join(links, {"node": _min_neighbours(links)})
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one link."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (name, has_root)"
    )
    node_status = endpoints.groupBy("name").agg(
        expr("bool_or(has_root) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Add a PageRank ``score`` to each ``node``, given ``edges`` (``source, target, weight``).

    Scores sum to 1, and dangling nodes distribute their score across all nodes. Iteration stops
    when the L1 change in scores between checkpoints is below ``tolerance``. Both inputs are read
    several times.

    The teleport mass is a scalar added to every node on each iteration. It is updated only at
    checkpoints, so the iterations in between need no global aggregation.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    outgoing = edges.groupBy(expr("source AS node")).agg(
        expr("sum(weight) AS total"),
        expr(f"ceil(count(*) / {EDGES_PER_LANE}) AS lanes"),
    )
    initial_state = (
        nodes.select("node").join(outgoing, "node", "left").withColumn("mass", lit(1.0))
    )
    state = materialize(initial_state.withColumn("before", lit(0.0)))
    transitions = salted_lookup_join(
        edges.withColumnRenamed("source", "node"), {"node": state}
    ).selectExpr(
        "node",
        "pmod(xxhash64(target), lanes) AS lane",
        "target",
        f"{damping}D * weight / total AS chance",
    )
    # Transitions stay partitioned by node and salt, so only scores and partial sums are shuffled.
    with cached(
        transitions.repartition(shuffle_partition_count(transitions), "node", "lane")
    ) as cached_transitions:
        while True:
            total, teleport_mass, delta = state.selectExpr(
                "sum(mass)",
                f"avg(mass * if(lanes IS NULL, 1, 1 - {damping}D))",
                "sum(abs(mass - before))",
            ).first()
            if not total or delta < tolerance * total:
                break
            state = materialize(
                _run_power_iterations(state, cached_transitions, teleport_mass)
            )
    return nodes.join(
        state.select("node", (col("mass") / (total or 1)).alias("score")), "node"
    )


def _run_power_iterations(
    checkpoint: DataFrame, transitions: DataFrame, teleport_mass: float
) -> DataFrame:
    """Update each node's ``mass`` for one checkpoint interval, keeping the old value in ``before``."""
    teleports = checkpoint.select(
        "node", "lanes", expr("mass AS before"), lit(teleport_mass).alias("mass")
    )
    state = checkpoint
    for _ in range(_STEPS_PER_CHECKPOINT):
        salted_scores = state.selectExpr(
            "node", "mass", "explode(sequence(0, lanes - 1)) AS lane"
        )
        state = (
            transitions.join(salted_scores.hint("shuffle_hash"), ["node", "lane"])
            .selectExpr("target AS node", "mass * chance AS mass")
            .unionByName(teleports, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *(F.sum(column).alias(column) for column in ("mass", "lanes", "before"))
            )
        )
    return state
