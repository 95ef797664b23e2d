"""Running numpy and Arrow kernels on pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

SLICE_ITEMS = 1 << 21


def slice_by_size(values: pa.Array, limit: int = SLICE_ITEMS) -> Iterator[slice]:
    """Cut texts or lists into runs of rows with at most ``limit`` bytes or elements in all.

    A longer row is a run of its own.
    """
    is_list = isinstance(values, (pa.ListArray, pa.LargeListArray))
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    edges = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1, int(np.searchsorted(edges, edges[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several consecutive pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sliced_udf(
    kernel: Callable[..., pa.Array], result: pa.DataType
) -> Callable[..., Column]:
    """A column function that calls ``kernel`` on ``slices`` of its first argument.

    A kernel's working memory is many times its input, so whole Arrow batches are too much.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        parts = [
            kernel(*(column[rows] for column in columns))
            for rows in slice_by_size(columns[0])
        ]
        return pa.concat_arrays(parts) if parts else pa.array([], result)

    apply.__name__ = kernel.__name__
    return arrow_udf(apply, from_arrow_type(result))
