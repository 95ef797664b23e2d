"""Per-file Parquet schema checks. Spark silently reads a column missing from a file as nulls."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf


def find_file_missing_columns(
    spark: SparkSession, files: Sequence[str], columns: Sequence[str]
) -> str | None:
    """Return a file that is missing any of ``columns``, or ``None``.

    Assumes the merged schema of ``files`` contains all ``columns``. Executors read only the
    footers. Files in storage that Arrow cannot open fall back to Spark, at one job per file.
    """
    if len(files) < 2:
        return None

    def has_columns(file: str) -> bool:
        try:
            return set(columns) <= set(
                pq.read_schema(file.replace("s3a://", "s3://", 1)).names
            )
        except (OSError, pa.ArrowException):
            return False

    @arrow_udf("boolean")
    def has_columns_udf(paths: pa.Array) -> pa.Array:
        return pa.array(map(has_columns, paths.to_pylist()), pa.bool_())

    files_df = spark.createDataFrame(pa.table({"file": files}))
    candidates = (
        row.file for row in files_df.filter(~has_columns_udf("file")).toLocalIterator()
    )
    return next(
        (f for f in candidates if set(columns) - set(spark.read.parquet(f).columns)),
        None,
    )
