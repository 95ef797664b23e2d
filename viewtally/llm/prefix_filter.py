"""Exact candidate generation for documents with high overlap, such as pages from one template.

LSH banding cannot separate these documents, but their rare shingles can. The bounds are the prefix
and positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    row_number,
    size,
    struct,
    when,
)

from viewtally.llm.joins import skew_join_groups
from viewtally.workspace import materialize


def hub_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Group nodes so that any two with a Jaccard similarity of ``percent`` or more share a group.

    ``sets`` has one row per ``node``, with its distinct ``shingles``. The result has one row of
    ``group``, ``node`` and ``n_shingles`` per membership; nodes that share no shingle are omitted.

    The candidate nodes for each shingle are grouped under their hub, the candidate with the fewest
    shingles. Nodes that share many shingles therefore still co-occur in few groups, and pairs are
    never enumerated.
    """
    prefixes = materialize(_prefixes(sets, percent))
    is_hub_candidate = col("n_shingles") <= col("largest_partner")
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min(when(is_hub_candidate, struct("n_shingles", "node"))).alias("hub"),
        F.max("largest_partner").alias("largest_member"),
        count("*").alias("size"),
    )
    shared_shingles = materialize(shingle_stats.filter("size > 1 AND hub IS NOT NULL"))
    members = skew_join_groups(prefixes, shared_shingles, "shingle", "node").filter(
        "hub.n_shingles <= largest_partner AND n_shingles <= largest_member"
    )
    return members.selectExpr("hub.node AS group", "node", "n_shingles").distinct()


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each node's prefix: the shingles that could be the rarest it shares with a match.

    Such a pair shares only that shingle and more frequent ones. This bounds their overlap, and
    therefore the size of the matching node (``largest_partner``).
    """
    sized_sets = materialize(sets.withColumn("n_shingles", size("shingles")))
    postings = sized_sets.select(
        "node", "n_shingles", explode("shingles").alias("shingle")
    )
    counts = postings.groupBy("shingle").count().filter("count > 1")
    shared_shingles = materialize(
        counts.selectExpr("shingle", "count AS holders", "count AS size")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    ranked = skew_join_groups(postings, shared_shingles, "shingle", "node").withColumn(
        "overlap", row_number().over(frequency_window)
    )
    return ranked.filter(f"100L * overlap >= {percent}L * n_shingles").selectExpr(
        "shingle",
        "node",
        "n_shingles",
        f"{100 + percent}L * overlap DIV {percent} - n_shingles AS largest_partner",
    )
