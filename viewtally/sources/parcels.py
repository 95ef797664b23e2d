"""Shuffle rows as compressed Parquet blobs (the ``parcel`` column).

Spark's shuffle format is row-based, in which a view takes five times its on-disk size. Rows with
the same shuffle key are therefore serialized into columnar blobs, which are shuffled instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, to_date, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from viewtally.workspace import task_count

# Target row counts, new plus existing, per deduplication hash bucket (lane) and per task.
ROWS_PER_LANE = 250_000
ROWS_PER_TASK = 1_000_000

# Number of Arrow batches (10,000 rows each by default) serialized at a time.
_BATCHES_PER_PACK = 10


def repartition_by_day(df: DataFrame, dated_by: str) -> DataFrame:
    """Repartition rows by day, using as few partitions per day as its size allows."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch["parcel"]:
                yield from pq.ParquetFile(blob.as_buffer()).iter_batches(
                    use_threads=False
                )

    packed = _pack_rows(df.withColumn("_address", xxhash64(to_date(dated_by))))
    return packed.hint("rebalance", "address").mapInArrow(unpack, df.schema)


def deduplicate_new_rows(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str], dated_by: str
) -> DataFrame:
    """Return one row of ``df`` per key not in ``existing_df``, using null-safe equality.

    Rows with the same key must fall on the same day. The result is clustered by day, so it can be
    written without another shuffle. Large days are split into hash buckets by key.
    """
    day = to_date(dated_by)
    schema = df.schema
    find_first_indices = _make_first_occurrence_finder(key)
    daily_counts = (
        df.select(dated_by).union(existing_df.select(dated_by)).groupBy(day).count()
    )
    row_counts = [count for _, count in daily_counts.collect()]
    num_buckets = ceil(max(row_counts, default=1) / ROWS_PER_LANE)
    num_tasks = task_count(df.sparkSession, sum(row_counts), ROWS_PER_TASK)
    shuffle_key = xxhash64(day, pmod(xxhash64(*key), lit(num_buckets))).alias(
        "_address"
    )

    def deduplicate_bucket(bucket: pa.Table) -> pa.Table:
        files = (pq.ParquetFile(blob.as_buffer()) for blob in bucket["parcel"])
        tables = [file.read(use_threads=False) for file in files]
        is_new_flags = bucket["is_new"].to_pylist()
        new_tables = [table for table, is_new in zip(tables, is_new_flags) if is_new]
        existing_keys = [
            table for table, is_new in zip(tables, is_new_flags) if not is_new
        ]
        if not new_tables:
            return to_arrow_schema(schema).empty_table()
        indices = find_first_indices([*existing_keys, *new_tables]) - sum(
            map(len, existing_keys)
        )
        return pa.concat_tables(new_tables).take(indices[indices >= 0])

    incoming = _pack_rows(df.select(shuffle_key, "*"), key).withColumn(
        "is_new", lit(True)
    )
    existing = _pack_rows(existing_df.select(shuffle_key, *key)).withColumn(
        "is_new", lit(False)
    )
    combined = incoming.union(existing).repartition(num_tasks, "address")
    return combined.groupBy("address").applyInArrow(deduplicate_bucket, schema)


def _pack_rows(df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Serialize rows into blobs by ``_address``, deduplicating each chunk on ``key`` if given."""
    find_first_indices = _make_first_occurrence_finder(key)
    batches_per_chunk = _BATCHES_PER_PACK

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            table = pa.Table.from_batches(chunk)
            table = (table.take(find_first_indices([table])) if key else table).sort_by(
                "_address"
            )
            groups = np.unique(
                table["_address"].to_numpy(), return_index=True, return_counts=True
            )
            payload = table.drop_columns("_address")
            blobs = []
            for _, start, length in zip(*groups):
                sink = pa.BufferOutputStream()
                group = payload.slice(start, length)
                pq.write_table(group, sink, compression="zstd", write_statistics=False)
                blobs.append(sink.getvalue().to_pybytes())
            yield pa.record_batch({"address": groups[0], "parcel": blobs})

    return df.mapInArrow(pack, "address bigint, parcel binary")


def _make_first_occurrence_finder(
    key: Sequence[str],
) -> Callable[[Sequence[pa.Table]], np.ndarray]:
    """Build a function that returns the index of each key's first occurrence across tables.

    It is a closure so that executors do not need this library installed.
    """

    def find_first_indices(tables: Sequence[pa.Table]) -> np.ndarray:
        key_tables = [table.select(list(key)).flatten() for table in tables]
        keys = pa.concat_tables(key_tables, promote_options="default")
        indexed = keys.append_column("_position", pa.array(np.arange(len(keys))))
        grouped = indexed.group_by(keys.column_names, use_threads=False)
        return np.sort(
            grouped.aggregate([("_position", "min")])["_position_min"].to_numpy()
        )

    return find_first_indices
