"""Deduplicate lines shared by many documents, such as boilerplate, keeping them in only one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_repeat,
    asc_nulls_last,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    desc_nulls_last,
    flatten,
    get,
    lit,
    md5,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from viewtally.llm.columns import (
    ASCII_WHITESPACE,
    ascii_lower,
    bind,
    split_lines,
    row_key,
    unique_column_name,
    sanitize_text,
)
from viewtally.llm.joins import skew_join_groups
from viewtally.workspace import materialize

# Bitmaps are broadcast only if their estimated size on each executor is within this limit.
MAX_BROADCAST_BYTES = 100_000_000
_BYTES_PER_BITMAP = 160


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for duplicate lines and the rule for which document retains them.

    Lines are normalized by trimming ASCII whitespace and lowercasing A to Z. A normalized line of
    at least ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept
    only in the one with the smallest id, or the largest id if ``newest_first`` is set.
    """

    min_chars: int = 40
    min_documents: int = 5
    newest_first: bool = True


def build_keep_bitmaps(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``key`` and a run-length encoded ``keep`` bitmap for each document with lines to drop.

    The bitmap holds the lengths of alternating runs of kept and dropped lines. Lines after the
    last run are kept. Documents are counted by id, so duplicate rows count once, and all rows with
    a null id count as one document that sorts last.

    No text is shuffled. The 128-bit hashes of the normalized lines are range-partitioned and sorted
    together with document and position, which spreads a hot key over many tasks. Each task streams
    its batches and resolves the hashes contained within a single batch. Hashes at batch boundaries
    are resolved by a separate aggregation.
    """
    id_order = desc_nulls_last("id") if config.newest_first else asc_nulls_last("id")
    sort_keys = ("hash", id_order, "content", "position")
    # Materialize first, because range partitioning needs an extra pass to choose its boundaries.
    occurrences = materialize(_line_occurrences(docs, config, id_col, text_col))
    sorted_df = occurrences.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_batch_duplicates(batch, config.min_documents)
            for batch in batches
            if batch.num_rows
        )

    schema = sorted_df.withColumn("settled", lit(None).cast("boolean")).schema
    candidates = materialize(sorted_df.mapInArrow(find_duplicates, schema))
    duplicates = candidates.filter("settled").unionByName(
        _resolve_boundary_duplicates(candidates.filter("NOT settled"), config)
    )
    duplicates_by_doc = duplicates.groupBy(
        struct("anonymous", "id", "content").alias("key")
    )
    return duplicates_by_doc.agg(
        bind(collect_set("position"), _run_lengths).alias("keep")
    )


def with_bitmaps(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    bitmap_col: str = "keep",
) -> DataFrame:
    """Add each row's bitmap from ``build_keep_bitmaps``, or an empty one if all lines are kept.

    Bitmaps are broadcast up to ``MAX_BROADCAST_BYTES``. Above that, both sides are shuffled once.
    """
    key_col = unique_column_name(docs, "key")
    runs_col = unique_column_name(docs, "runs")
    bitmaps = materialize(
        build_keep_bitmaps(docs, config, id_col=id_col, text_col=text_col)
    )
    (estimated_bytes,) = bitmaps.select(
        F.sum(_BYTES_PER_BITMAP + 4 * size("keep").cast("long"))
    ).first()
    if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
        bitmaps = broadcast(bitmaps)
    keyed_df = docs.withColumn(key_col, row_key(col(id_col), col(text_col)))
    joined_df = keyed_df.join(bitmaps.toDF(key_col, runs_col), key_col, "left")
    return joined_df.withColumn(bitmap_col, coalesce(runs_col, array())).drop(
        key_col, runs_col
    )


def apply_bitmap(text: Column, run_lengths: Column) -> Column:
    """Return the array of lines in ``text`` that the run-length encoded bitmap keeps."""
    keep_mask = flatten(
        transform(run_lengths, lambda length, i: array_repeat(i % 2 == 0, length))
    )

    def filter_lines(mask: Column) -> Column:
        return F.filter(
            split_lines(text), lambda _, i: coalesce(get(mask, i), lit(True))
        )

    return bind(keep_mask, filter_lines)


def drop_shared_lines(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the duplicate lines identified by ``build_keep_bitmaps`` from each row's text.

    All rows are returned. Null or empty text counts as one empty line and is left unchanged. If
    every line is dropped, the text becomes an empty string.
    """
    bitmap_col = unique_column_name(docs, "keep")
    docs_with_bitmaps = with_bitmaps(
        docs, config, id_col=id_col, text_col=text_col, bitmap_col=bitmap_col
    )
    deduplicated_text = array_join(
        apply_bitmap(sanitize_text(text_col), col(bitmap_col)), "\n"
    )
    text = when(size(bitmap_col) > 0, deduplicated_text).otherwise(col(text_col))
    return docs_with_bitmaps.withColumn(text_col, text).drop(bitmap_col)


def _line_occurrences(
    docs: DataFrame, config: LineDedupConfig, id_col: str, text_col: str
) -> DataFrame:
    def hash_if_long(trimmed: Column) -> Column:
        return when(
            F.length(trimmed) >= config.min_chars, unhex(md5(ascii_lower(trimmed)))
        )

    hashes = transform(
        split_lines(sanitize_text(text_col)),
        lambda line: bind(btrim(line, lit(ASCII_WHITESPACE)), hash_if_long),
    )
    keyed_df = docs.select(row_key(col(id_col), col(text_col)), hashes).toDF(
        "key", "hashes"
    )
    lines = keyed_df.select(
        "key.*", posexplode_outer("hashes").alias("position", "hash")
    )
    return lines.filter(col("hash").isNotNull())


def _find_batch_duplicates(batch: pa.RecordBatch, min_documents: int) -> pa.RecordBatch:
    """Return the occurrences to drop from a sorted batch, plus the unresolved boundary rows.

    The first and last hash may span batches, so all their rows are returned with ``settled`` false.
    """
    is_hash_start = _run_start_mask(batch["hash"])
    is_doc_start = (
        is_hash_start
        | _run_start_mask(batch["id"])
        | _run_start_mask(batch["anonymous"])
    )
    hash_index = np.cumsum(is_hash_start) - 1
    doc_index = np.cumsum(is_doc_start)
    is_shared = np.bincount(hash_index, is_doc_start)[hash_index] >= min_documents
    is_later_doc = doc_index > doc_index[is_hash_start][hash_index]
    is_resolved = (hash_index > 0) & (hash_index < hash_index[-1])
    return batch.append_column("settled", pa.array(is_resolved)).filter(
        ~is_resolved | (is_shared & is_later_doc)
    )


def _run_start_mask(values: pa.Array) -> np.ndarray:
    differs = pc.not_equal(values[1:], values[:-1]).fill_null(False)
    return np.append(True, differs.to_numpy(zero_copy_only=False))


def _resolve_boundary_duplicates(
    occurrences: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Return the occurrences to drop for hashes that may span batches and partitions."""
    first_id = F.max("id") if config.newest_first else F.min("id")
    hash_stats = occurrences.groupBy("hash").agg(
        first_id.alias("first"),
        count_distinct(struct("id")).alias("documents"),
        count("*").alias("size"),
    )
    shared_hashes = materialize(
        hash_stats.filter(col("documents") >= config.min_documents).drop("documents")
    )
    joined_df = skew_join_groups(
        occurrences, shared_hashes, "hash", struct("id", "content", "position")
    )
    return joined_df.filter("NOT (id <=> first)").drop("first")


def _run_lengths(dropped: Column) -> Column:
    """Run-length encode a set of dropped line positions as a keep bitmap."""
    next_positions = transform(dropped, lambda position: position + 1)
    run_boundaries = concat(
        array_except(dropped, next_positions), array_except(next_positions, dropped)
    )

    def delta_encode(offsets: Column) -> Column:
        return transform(
            offsets, lambda offset, i: offset - coalesce(get(offsets, i - 1), lit(0))
        )

    return bind(sort_array(run_boundaries), delta_encode)
