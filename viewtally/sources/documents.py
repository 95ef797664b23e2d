"""Read and write document collection exports in JSON Lines format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's default format truncates to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


class DocumentKeyError(ValueError):
    """Raised when documents have null or duplicate keys."""


def write_documents(df: DataFrame, path: str) -> None:
    """Write rows as JSON documents to a new directory. Null fields are omitted."""
    df.write.option("timestampNTZFormat", _TIME_FORMAT).json(path)


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read documents with a declared schema. Missing fields become null; malformed lines fail."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def require_unique_key(documents: DataFrame, key: str) -> None:
    """Raise ``DocumentKeyError`` on null or duplicate keys, listing up to five of them."""
    violations = (
        documents.groupBy(key).count().filter(f"`{key}` IS NULL OR count > 1").take(5)
    )
    if violations:
        raise DocumentKeyError(
            f"missing or repeated {key}: {[row[key] for row in violations]}"
        )
