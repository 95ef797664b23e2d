"""Find titles with similar audiences across a whole catalogue without comparing all pairs.

Similarity is the Jaccard index: the viewers of both titles divided by the viewers of either.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least, theta_sketch_estimate, xxhash64

from viewtally.operators.skew import salted_lookup_join
from viewtally.workspace import materialize

# Viewers in more than this many title audiences are excluded from the pairwise self-join.
WIDE_VIEWER_POOLS = 64

# Each audience is summarized by the minimum viewer hash in each of this many bins.
_NUM_BINS = 2048
_HASHES_PER_BAND = 3
_TITLES_PER_TILE = 256

# Size in 64-bit words of the signature that prefilters candidate pairs, one bit per extra hash.
_PREFILTER_WORDS = 8


def build_similarity_edges(
    audiences: DataFrame,
    min_shared: int = 2,
    min_similarity: Fraction = Fraction(1, 5),
    hub_threshold: int = WIDE_VIEWER_POOLS,
) -> DataFrame:
    """Build edges ``a, b`` with the same connected components as the full title similarity graph.

    ``audiences`` has distinct rows of ``title`` and ``user_id`` and is read several times. Every
    edge meets the thresholds, but edges that do not affect connectivity may be omitted.

    Candidate pairs come from a self-join on regular viewers. Hub viewers are those in more than
    ``hub_threshold`` audiences. A hub, such as a public venue, may be in every audience, so its
    titles are paired with only a few representatives. A pair's shared hub viewers are then looked
    up only if they could bring it up to the thresholds.
    """
    numerator, denominator = min_similarity.as_integer_ratio()

    def edge_condition(shared_expr: str) -> str:
        return f"{shared_expr} >= {min_shared} AND ({shared_expr}) * {denominator + numerator} >= sizes * {numerator}"

    viewer_degrees = audiences.groupBy("user_id").agg(expr("count(*) AS breadth"))
    with_degrees = materialize(
        salted_lookup_join(audiences, {"user_id": viewer_degrees})
    )
    audience_sizes = with_degrees.groupBy("title").agg(
        expr(
            f"(count(*) AS size, title, count_if(breadth > {hub_threshold}) AS venues) AS pool"
        )
    )
    members = materialize(salted_lookup_join(with_degrees, {"title": audience_sizes}))
    regular_members = members.where(f"breadth <= {hub_threshold}")
    hub_members = members.where(f"breadth > {hub_threshold}")

    cooccurrences = regular_members.join(
        regular_members.selectExpr("user_id", "pool AS other"), "user_id"
    )
    candidate_pairs = (
        cooccurrences.where("pool < other")
        .selectExpr("pool", "other", "1L AS met")
        .union(
            _representative_pairs(hub_members)
            .where(edge_condition("most"))
            .selectExpr("pool", "other", "0L")
        )
        .selectExpr(
            "least(pool, other).title AS a",
            "greatest(pool, other).title AS b",
            "pool.size + other.size AS sizes",
            "least(pool.size, other.size) AS most",
            "least(pool.venues, other.venues) AS venues",
            "met",
        )
        .where(edge_condition("most"))
        .groupBy("a", "b", "sizes", "venues")
        .agg(expr("sum(met) AS met"))
        .where(edge_condition("met + venues"))
    )
    return (
        salted_lookup_join(
            materialize(candidate_pairs),
            {"a": hub_members.selectExpr("title AS a", "user_id")},
        )
        .join(
            hub_members.selectExpr("title AS b", "user_id", "true AS found"),
            ["b", "user_id"],
            "left",
        )
        .groupBy("a", "b", "sizes", "met")
        .agg(expr("count(found) AS looked_up"))
        .where(edge_condition("met + looked_up"))
        .select("a", "b")
    )


def _representative_pairs(hub_members: DataFrame) -> DataFrame:
    """Return ``pool, other`` audience pairs that cover all edges formed by hub viewers alone.

    Such an edge depends only on the two audiences' sizes and prefixes. With viewers sorted by
    descending degree (``breadth``), a prefix holds those whose degree is at least that of the
    lowest-degree shared viewer. Among audiences with the same prefix, the smallest matches anything
    the others match, so it is their representative. ``most`` is the length of the shorter prefix.
    """
    running_window = "OVER (PARTITION BY title ORDER BY breadth DESC)"
    digest = ", ".join(
        f"bit_xor(xxhash64({seed}, user_id)) {running_window}" for seed in range(2)
    )
    prefix_exprs = [f"count(*) {running_window} AS length", f"array({digest}) AS tail"]
    prefixes = materialize(hub_members.selectExpr("user_id", "pool", *prefix_exprs))
    representatives = prefixes.groupBy("user_id", "tail").agg(
        expr("min(pool) AS other"), expr("min(length) AS other_length")
    )
    pairs = salted_lookup_join(
        prefixes, {"user_id": representatives.drop("tail")}, "inner"
    ).where("pool != other")
    return pairs.selectExpr(
        "pool",
        "other",
        "pool.size + other.size AS sizes",
        "least(length, other_length) AS most",
    )


def find_similar_audiences(
    views: DataFrame,
    threshold: float = 0.3,
    min_viewers: int = 10,
    recall: float = 0.99,
    seed: int = 0,
) -> DataFrame:
    """Find similar title pairs ``title_a < title_b`` and their estimated ``similarity``.

    MinHash LSH selects a pair at the threshold as a candidate with a probability of about
    ``recall``, and more similar pairs almost always. A short signature filters out clearly
    dissimilar candidates as they are generated. The rest are scored with theta sketches, which are
    exact up to 4,096 viewers. The cutoff is slightly below the threshold so that estimation error
    does not drop pairs above it. All sketches have a fixed size, regardless of audience size.
    """
    valid_views = views.dropna(subset=["title", "user_id"])
    hashed = valid_views.select("title", xxhash64("user_id").alias("viewer"))
    audiences = (
        hashed.groupBy("title")
        .agg(expr("theta_sketch_agg(viewer, 12) AS audience"))
        .withColumn("size", theta_sketch_estimate("audience"))
        .where(f"size >= {min_viewers}")
    )
    min_hashes = (
        hashed.groupBy("title", expr(f"pmod(viewer, {_NUM_BINS})"))
        .agg(expr("min(viewer) AS smallest"))
        .groupBy("title")
        .agg(expr("collect_list(smallest) AS minima"))
    )
    title_sketches = materialize(audiences.join(min_hashes, "title"))

    num_bands = math.ceil(
        math.log(1 - recall) / math.log(1 - threshold**_HASHES_PER_BAND)
    )
    signatures = materialize(
        _minhash_signatures(title_sketches.select("title", "minima"), num_bands, seed)
    )
    # Candidate rows are small but expensive to score, so partitions must not be coalesced by size.
    parallelism = views.sparkSession.sparkContext.defaultParallelism
    candidate_pairs = _lsh_candidate_pairs(signatures, threshold).repartition(
        parallelism
    )
    for side in "ab":
        aliased_cols = [
            f"{column} AS {column}_{side}" for column in ("title", "audience", "size")
        ]
        candidate_pairs = candidate_pairs.join(
            title_sketches.selectExpr(*aliased_cols), f"title_{side}"
        )
    intersection_size = expr(
        "theta_sketch_estimate(theta_intersection(audience_a, audience_b))"
    )
    return (
        candidate_pairs.withColumn(
            "shared", least(intersection_size, "size_a", "size_b")
        )
        .selectExpr(
            "title_a", "title_b", "shared / (size_a + size_b - shared) AS similarity"
        )
        .where(f"similarity >= {0.9 * threshold}")
    )


def _minhash_signatures(titles: DataFrame, num_bands: int, seed: int) -> DataFrame:
    """Compute each title's LSH ``buckets`` and prefilter ``bits``.

    Each hash function selects the first non-empty bin in its own random permutation of the bins.
    """

    def compute_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng(seed)
        num_band_hashes = num_bands * _HASHES_PER_BAND
        bin_sort_keys = rng.random(
            (_NUM_BINS, num_band_hashes + 64 * _PREFILTER_WORDS), np.float32
        )
        multipliers = rng.integers(0, 2**62, bin_sort_keys.shape[1]) * 2 + 1

        def build_signature_row(title: str, min_hashes: np.ndarray) -> tuple:
            selected_hashes = min_hashes[
                bin_sort_keys[min_hashes % _NUM_BINS].argmin(axis=0)
            ]
            mixed_hashes = selected_hashes * multipliers
            band_hashes = selected_hashes[:num_band_hashes].reshape(num_bands, -1)
            # A band whose hashes all select the same viewer shows only that this viewer is shared,
            # and would put all of a hub viewer's titles into one bucket.
            is_informative = (band_hashes != band_hashes[:, :1]).any(axis=1) | (
                len(min_hashes) == 1
            )
            buckets = (
                mixed_hashes[:num_band_hashes]
                .reshape(num_bands, -1)
                .sum(axis=1)[is_informative]
            )
            return (
                title,
                buckets,
                np.packbits(mixed_hashes[num_band_hashes:] < 0).view(np.int64),
            )

        for batch in batches:
            rows = map(build_signature_row, batch["title"], batch["minima"])
            yield pd.DataFrame(rows, columns=["title", "buckets", "bits"])

    return titles.mapInPandas(
        compute_signatures, "title string, buckets array<bigint>, bits array<bigint>"
    )


def _lsh_candidate_pairs(signatures: DataFrame, threshold: float) -> DataFrame:
    """Return distinct title pairs that share an LSH bucket and pass a Hamming distance prefilter.

    Titles with identical audiences collide in every band, so buckets with the same members are
    deduplicated. Large buckets are split into tiles that are processed by different tasks. A pair
    passes if its Hamming distance is at most 3 standard deviations above the distance expected at
    the threshold.
    """
    buckets = signatures.selectExpr("title", "bits", "explode(buckets) AS bucket")
    candidate_buckets = (
        buckets.groupBy("bucket")
        .agg(expr("count(*) AS mates"), expr("bit_xor(xxhash64(title)) AS members"))
        .where("mates > 1")
        .groupBy("mates", "members")
        .agg(expr("min(bucket) AS bucket"))
        .selectExpr("bucket", f"mates DIV {_TITLES_PER_TILE} + 1 AS tiles")
    )
    tiled = buckets.join(candidate_buckets, "bucket")
    assigned_tile = "pmod(xxhash64(title), tiles)"
    all_tiles = "explode(sequence(0, tiles - 1))"
    left = tiled.selectExpr(
        "bucket",
        f"{assigned_tile} AS tile_a",
        f"{all_tiles} AS tile_b",
        "title AS title_a",
        "bits AS bits_a",
    )
    right = tiled.selectExpr(
        "bucket",
        f"{all_tiles} AS tile_a",
        f"{assigned_tile} AS tile_b",
        "title AS title_b",
        "bits AS bits_b",
    )
    num_bits = 64 * _PREFILTER_WORDS
    mismatch_prob = (1 - threshold) / 2
    max_distance = num_bits * mismatch_prob + 3 * math.sqrt(
        num_bits * mismatch_prob * (1 - mismatch_prob)
    )
    hamming_distance = " + ".join(
        f"bit_count(bits_a[{n}] ^ bits_b[{n}])" for n in range(_PREFILTER_WORDS)
    )
    pairs = left.join(right, ["bucket", "tile_a", "tile_b"]).where("title_a < title_b")
    return (
        pairs.where(f"{hamming_distance} <= {int(max_distance)}")
        .select("title_a", "title_b")
        .distinct()
    )
