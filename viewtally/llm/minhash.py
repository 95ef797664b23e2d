"""Near-duplicate detection with MinHash and LSH banding, verified on the full shingle sets."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    substring,
    xxhash64,
)

from viewtally.llm.batches import lengths_to_offsets, sliced_udf
from viewtally.llm.columns import row_key, unique_column_name, sanitize_text
from viewtally.llm.components import collapse_exact_duplicates, with_representatives
from viewtally.llm.joins import skew_join_groups, prefilter_by_keys
from viewtally.llm.prefix_filter import hub_groups
from viewtally.llm.tiles import Similar, link_within_groups
from viewtally.workspace import materialize

_SKETCH_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("fingerprint", pa.binary()),
        ("signature", pa.binary()),
    ]
)
_SHINGLE_SET_TYPE = pa.list_(pa.int64())
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512

# Signatures match if their agreement is at most this many standard deviations below the threshold.
_SIGNATURE_TOLERANCE = 4.5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and similarity functions for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    ``percent`` or more. With the defaults, the false negative rate is about 2 in 100,000 exactly at
    the threshold, and 1 in 100 million at 85%. Each task compares blocks of at most roughly
    ``block_rows`` documents and ``block_shingles`` shingles; neither affects the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_hashes: int = 5
    seed: int = 0
    block_rows: int = 256
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_hashes) < 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, and shingles and bands not empty"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's shingles."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``shingles`` as signed longs."""
        return pa.array(
            [self.shingles(text).view(np.int64) for text in texts.to_pylist()],
            _SHINGLE_SET_TYPE,
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's size, 128-bit fingerprint and signature (16 bits per hash)."""
        shape = (2, self.bands * self.band_hashes, 1)
        multipliers, addends = np.random.default_rng(self.seed).integers(
            0, 2**64, shape, np.uint64
        )
        multipliers |= np.uint64(1)

        def sketch_shingles(shingles: np.ndarray) -> tuple:
            if not len(shingles):
                return 0, None, None
            min_hashes = np.full(len(multipliers), 2**64 - 1, np.uint64)
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                hashes = multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
                hashes += addends
                np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
            # The high bits of a minimum hash are mostly zero, so use lower bits.
            signature = (min_hashes >> np.uint64(16)).astype(np.uint16)
            return len(shingles), xxhash.xxh3_128_digest(shingles), signature.tobytes()

        return pa.array(
            [sketch_shingles(self.shingles(text)) for text in texts.to_pylist()],
            _SKETCH_TYPE,
        )

    def match_signatures(self, signatures: list[bytes]) -> Similar:
        """Return a predicate that selects candidate pairs by signature agreement."""
        min_hashes = np.frombuffer(b"".join(signatures), np.uint16).reshape(
            len(signatures), -1
        )
        threshold = self.percent / 100
        num_hashes = min_hashes.shape[1]
        required_matches = num_hashes * threshold - _SIGNATURE_TOLERANCE * math.sqrt(
            num_hashes * threshold * (1 - threshold)
        )
        return (
            lambda row, candidates: (min_hashes[candidates] == min_hashes[row]).sum(
                axis=1
            )
            >= required_matches
        )

    def match_texts(self, texts: list[bytes]) -> Similar:
        """Return a predicate that checks the Jaccard threshold on the full shingle sets."""
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        codes, unique_shingles = pd.factorize(np.concatenate(shingle_sets))
        shingle_sets = np.split(codes, np.cumsum(sizes)[:-1])

        def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            in_row = np.zeros(len(unique_shingles), bool)
            in_row[shingle_sets[row]] = True
            is_shared = in_row[
                np.concatenate([shingle_sets[candidate] for candidate in candidates])
            ]
            intersection_sizes = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            return 100 * intersection_sizes >= self.percent * (
                sizes[row] + sizes[candidates] - intersection_sizes
            )

        return is_similar


def near_duplicates(
    docs: DataFrame,
    method: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each input row.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
    yields a single shingle of all its words. Null or blank text has no shingles and matches
    nothing. ``component_id`` is the minimum id in the row's connected component, and rows with that
    id are ``kept``. Matching uses only the text, so repeated rows are ordinary duplicates, and
    ``component_id`` is null only if the component has no non-null id. Other columns are ignored.

    Identical shingle sets are deduplicated first. Sets that share an LSH bucket and have similar
    signatures form candidate clusters. A second pass fetches the candidates' texts to verify the
    matches within each cluster. A large cluster of similar but mostly non-matching texts is first
    split by prefix filtering on rare shingles, which loses no matches.
    """
    labeled_df = _assign_components(docs, method, id_col, text_col)
    return labeled_df.select(
        col("key.id").alias(id_col), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` component, preserving all columns.

    The row with the minimum id is kept. Rows with the same id and text are deduplicated.
    """
    key_col = unique_column_name(docs, "key")
    labeled_df = _assign_components(docs, method, id_col, text_col)
    duplicate_keys = materialize(
        labeled_df.where("key != keeper").select(col("key").alias(key_col))
    )
    keyed_df = docs.withColumn(key_col, _document_key(id_col, text_col))
    # Duplicate rows are dropped before the shuffle, and the join reuses its partitioning.
    deduplicated_df = keyed_df.dropDuplicates([key_col])
    return deduplicated_df.join(duplicate_keys, key_col, "left_anti").drop(key_col)


def _document_key(id_col: str, text_col: str) -> Column:
    return row_key(col(id_col), col(text_col))


def _assign_components(
    docs: DataFrame, method: MinHash, id_col: str, text_col: str
) -> DataFrame:
    texts = docs.select(
        _document_key(id_col, text_col).alias("key"),
        sanitize_text(text_col).cast("binary").alias("payload"),
    )
    sketched_df = texts.select(
        "key", sliced_udf(method.sketch, _SKETCH_TYPE)("payload").alias("sketch")
    )
    sketches = materialize(sketched_df.select("key", "sketch.*"))
    nodes = collapse_exact_duplicates(sketches, "n_shingles", "signature")
    buckets = _bucket_members(nodes, method)
    clusters = link_within_groups(
        buckets, method.match_signatures, _buckets_to_candidate_clusters
    )
    candidates = _cluster_members(clusters.join(nodes, "node"), texts, method)
    components = link_within_groups(
        candidates, method.match_texts, partial(_link_by_prefix_filter, method)
    )
    return with_representatives(sketches.drop("signature"), nodes, components)


def _bucket_members(nodes: DataFrame, method: MinHash) -> DataFrame:
    """Return the members of LSH buckets that have multiple nodes, with their signatures.

    Near-duplicates collide in many bands, so buckets with identical members are deduplicated.
    """
    band_bytes = 2 * method.band_hashes
    bucket_keys = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(method.bands)
    ]
    entries = nodes.select("node", explode(array(*bucket_keys)).alias("group"))
    buckets = entries.groupBy("group").agg(
        count("*").alias("size"),
        F.min("node").alias("least"),
        bit_xor(xxhash64("node")).alias("members"),
    )
    buckets_by_members = buckets.where("size > 1").groupBy("size", "least", "members")
    num_blocks = ceil(col("size") / method.block_rows).alias("blocks")
    unique_buckets = materialize(
        buckets_by_members.agg(F.min("group").alias("group")).select(
            "group", "size", num_blocks
        )
    )
    members = materialize(
        skew_join_groups(
            prefilter_by_keys(entries, unique_buckets, "group"),
            unique_buckets,
            "group",
            "node",
        )
    )
    signatures = prefilter_by_keys(
        nodes.selectExpr("node", "signature AS payload"), members, "node"
    )
    return materialize(members.join(signatures, "node"))


def _cluster_members(
    clustered_nodes: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Join each candidate cluster member to one representative text with its shingle set."""
    candidates = materialize(
        clustered_nodes.selectExpr("component AS group", "node", "key", "n_shingles")
    )
    members = _with_block_counts(candidates, method)
    members_with_text = (
        prefilter_by_keys(texts, candidates, "key")
        .dropDuplicates(["key"])
        .join(members, "key")
    )
    return materialize(members_with_text.select("group", "blocks", "node", "payload"))


def _buckets_to_candidate_clusters(diffuse: DataFrame) -> DataFrame:
    """Treat each bucket that signatures cannot resolve as one cluster, to verify on full text."""
    return diffuse.select("node", "largest")


def _link_by_prefix_filter(method: MinHash, diffuse: DataFrame) -> DataFrame:
    """Find the exact connected components of sparsely connected clusters by prefix filtering."""
    texts = materialize(diffuse.select("node", "payload"))
    shingle_sets = texts.select(
        "node",
        sliced_udf(method.shingle_sets, _SHINGLE_SET_TYPE)("payload").alias("shingles"),
    )
    members = _with_block_counts(
        materialize(hub_groups(shingle_sets, method.percent)), method
    )
    return link_within_groups(
        materialize(members.join(texts, "node")), method.match_texts
    )


def _with_block_counts(members: DataFrame, method: MinHash) -> DataFrame:
    """Add the number of ``blocks`` each group's texts need to the materialized ``members``."""
    fractional_blocks = greatest(
        count("*") / method.block_rows, F.sum("n_shingles") / method.block_shingles
    )
    group_sizes = members.groupBy("group").agg(
        count("*").alias("size"), ceil(fractional_blocks).alias("blocks")
    )
    return skew_join_groups(members, materialize(group_sizes), "group", "node")
