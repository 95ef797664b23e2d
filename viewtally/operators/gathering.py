"""Co-locate each viewer's views in partitions whose size does not grow with the input.

Spark sizes tasks by compressed input bytes. A task that explodes each view into many groups holds
far more data than that, so its input is first repartitioned to an explicit partition count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from viewtally.functions.measures import ADDITIVE_MEASURES

VIEWER_SALT_COLUMN = "viewer_lane"

# Salt buckets per task: enough to balance load, but few enough to keep its group count small.
_LANES_PER_TASK = 8

# Number of Arrow batches (10,000 rows each by default) aggregated at a time.
_BATCHES_PER_MERGE = 10


def partial_aggregate(
    df: DataFrame, by: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Group by ``by`` and sum ``sum_cols`` within each chunk of consecutive Arrow batches.

    Like Spark's partial aggregation, this prevents duplicate rows from overloading one task after
    a shuffle. Unlike Spark's, it buffers a fixed number of rows, so a group may yield several rows.
    """
    by = list(dict.fromkeys(by))
    df = df.select(*by, *sum_cols)
    batches_per_chunk = _BATCHES_PER_MERGE

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            table = pa.Table.from_batches(chunk)
            # Sum as decimals to avoid silent overflow; an out-of-range sum fails when cast back.
            widened_fields = [
                f.with_type(pa.decimal128(38)) if f.name in sum_cols else f
                for f in table.schema
            ]
            grouped = table.cast(pa.schema(widened_fields)).group_by(
                by, use_threads=False
            )
            totals = grouped.aggregate([(column, "sum") for column in sum_cols])
            yield from totals.rename_columns(table.column_names).cast(
                table.schema
            ).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema)


def repartition_by_viewer(
    views: DataFrame,
    keep: Sequence[str],
    num_partitions: int,
    by: Sequence[str] = (),
    groups: int = 1,
) -> DataFrame:
    """Repartition into ``num_partitions``, co-locating a viewer's views within each ``by`` group.

    ``groups`` is the estimated number of ``by`` groups. Returns ``by``, ``keep``, the
    ``viewer_group_columns`` and the ``ADDITIVE_MEASURES``. Grouping by at least ``by`` and the
    viewer columns needs no further shuffle.
    """
    num_salts = ceil(_LANES_PER_TASK * num_partitions / max(groups, 1))
    return (
        partial_aggregate(views, [*by, *keep, "user_id"], ADDITIVE_MEASURES)
        .withColumn(VIEWER_SALT_COLUMN, expr(f"pmod(xxhash64(user_id), {num_salts})"))
        .repartition(num_partitions, *by, VIEWER_SALT_COLUMN)
    )


def viewer_group_columns(views: DataFrame) -> list[str]:
    """Return the grouping columns for a viewer: ``user_id``, plus the salt column if present."""
    return (
        ["user_id", VIEWER_SALT_COLUMN]
        if VIEWER_SALT_COLUMN in views.columns
        else ["user_id"]
    )
