"""Exact pairwise audience overlap between items, such as channels or tracked titles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    collect_set,
    desc,
    explode,
    expr,
    sort_array,
)

from viewtally.workspace import materialize

# Items per tile in the matrix multiplication. Bounds task memory regardless of the item count.
_TILE_SIZE = 1024


def shared_viewers(
    views: DataFrame, item_col: str, by: Sequence[str] = (), tile: int = _TILE_SIZE
) -> DataFrame:
    """Count shared viewers and audience sizes for each ordered pair of distinct, overlapping items.

    Returns ``item_a``, ``item_b``, ``viewers_a``, ``viewers_b`` and ``shared_viewers``.

    A viewer's items are never exploded into pairs. Each batch is encoded as a binary viewer-item
    matrix ``X``, ``X.T @ X`` gives its co-occurrence counts, and Spark sums these small partial
    results.
    """
    group_keys = list(by)

    def count_cooccurrences(baskets: pa.ListArray) -> Iterator[dict]:
        encoded = baskets.flatten().dictionary_encode()
        item_indices = encoded.indices.to_numpy()
        items = encoded.dictionary
        viewer_indices = baskets.value_parent_indices().to_numpy()

        def build_tile(offset: int) -> np.ndarray:
            in_tile = (item_indices >= offset) & (item_indices < offset + tile)
            matrix = np.zeros(
                (len(baskets), min(tile, len(items) - offset)), np.float32
            )
            matrix[viewer_indices[in_tile], item_indices[in_tile] - offset] = 1
            return matrix

        for offset_a in range(0, len(items), tile):
            left = build_tile(offset_a)
            for offset_b in range(0, len(items), tile):
                counts = left.T @ (
                    left if offset_b == offset_a else build_tile(offset_b)
                )
                a, b = np.nonzero(counts)
                pairs = {
                    "item_a": items.take(offset_a + a),
                    "item_b": items.take(offset_b + b),
                }
                yield {**pairs, "shared": counts[a, b].astype(np.int64)}

    def count_batch_overlaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column("row", [np.arange(len(batch))])
            groups = (
                indexed.group_by(group_keys).aggregate([("row", "list")])
                if group_keys
                else None
            )
            for rows in (
                [batch.take(indices.values) for indices in groups["row_list"]]
                if group_keys
                else [batch]
            ):
                for counts in count_cooccurrences(rows["basket"]):
                    key_arrays = {
                        name: pa.repeat(rows[name][0], len(counts["shared"]))
                        for name in group_keys
                    }
                    yield pa.record_batch({**key_arrays, **counts})

    valid_views = views.dropna(subset=[item_col, "user_id"])
    baskets = valid_views.groupBy(*group_keys, "user_id").agg(
        collect_set(item_col).alias("basket")
    )
    output_template = valid_views.selectExpr(
        *group_keys,
        f"`{item_col}` AS item_a",
        f"`{item_col}` AS item_b",
        "0L AS shared",
    )
    pair_counts = (
        baskets.drop("user_id")
        .mapInArrow(count_batch_overlaps, output_template.schema)
        .groupBy(*group_keys, "item_a", "item_b")
        .agg(expr("sum(shared) AS shared_viewers"))
    )
    diagonal = expr("max(if(item_a = item_b, shared_viewers, NULL))")
    audience_sizes = {
        f"viewers_{side}": diagonal.over(
            Window.partitionBy(*group_keys, f"item_{side}")
        )
        for side in "ab"
    }
    return pair_counts.withColumns(audience_sizes).filter("item_a != item_b")


def greedy_max_coverage(views: DataFrame, item_col: str, max_items: int) -> DataFrame:
    """Greedily select up to ``max_items`` items, maximizing incremental reach at each step.

    Returns ``step``, the item, ``added_viewers`` and ``total_viewers``. The views are scanned once:
    viewers with the same item set are grouped into one weighted row, and each step aggregates
    those rows and collects only the top item to the driver.
    """
    valid_views = views.dropna(subset=[item_col, "user_id"])
    baskets = materialize(
        valid_views.groupBy("user_id")
        .agg(sort_array(collect_set(item_col)).alias("basket"))
        .groupBy("basket")
        .agg(expr("count(*) AS viewers"))
    )
    selected, total_reach = [], 0
    for step in range(1, max_items + 1):
        gains = (
            baskets.select(explode("basket").alias("name"), "viewers")
            .groupBy("name")
            .sum()
        )
        best = gains.toDF("name", "added").orderBy(desc("added"), "name").first()
        if best is None:
            break
        total_reach += best.added
        selected.append((step, best.name, best.added, total_reach))
        baskets = baskets.filter(~array_contains("basket", best.name))
    column_types = {
        "step": "int32",
        item_col: "string",
        "added_viewers": "int64",
        "total_viewers": "int64",
    }
    rows = [dict(zip(column_types, values)) for values in selected]
    return views.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(column_types))
    )
