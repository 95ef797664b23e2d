"""Data skew handling for view-level joins and windows with hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from viewtally.workspace import materialize

# A key with more than HOT_KEY_SHARE of the rows is salted across at least SALT_BUCKETS buckets.
HOT_KEY_SHARE = 0.02
SALT_BUCKETS = 128

# With many shuffle partitions, a key is also hot if it has more rows than this many average tasks.
HOT_KEY_TASKS = 4

# Split off at most MAX_SPLIT_KEYS keys, and only those with more than MIN_SPLIT_ROWS rows.
MAX_SPLIT_KEYS = 10_000
MIN_SPLIT_ROWS = 1000


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` on a non-null key column into rows with regular keys and rows with hot keys.

    A regular key has at most ``MIN_SPLIT_ROWS`` rows or 1 / ``MAX_SPLIT_KEYS`` of all rows, so it
    is safe to sort in one task. ``MAX_SPLIT_KEYS`` also bounds the broadcast list of hot keys.
    """
    counts = df.groupBy(key).count().filter(f"count > {MIN_SPLIT_ROWS}")
    top_counts = counts.orderBy(desc("count"), key).limit(MAX_SPLIT_KEYS)
    hot_keys = broadcast(materialize(top_counts.select(key)))
    return df.join(hot_keys, key, "left_anti"), df.join(hot_keys, key, "left_semi")


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[str, list]:
    """Find up to ``MAX_SPLIT_KEYS`` hot values per key column, possibly with false positives.

    The more shuffle partitions there are, the smaller the share that makes a value hot. Shares are
    estimated from a 2% sample. Estimation errors affect only load balancing, never results.
    """
    min_share = max(
        min(HOT_KEY_SHARE, HOT_KEY_TASKS / shuffle_partition_count(df)),
        1 / MAX_SPLIT_KEYS,
    )
    frequent_items = (
        df.select(*keys).sample(0.02, seed=0).freqItems(list(keys), min_share).first()
    )
    return {
        key: sorted(set(values) - {None}) for key, values in zip(keys, frequent_items)
    }


def salted_lookup_join(
    df: DataFrame, lookups: Mapping[str, DataFrame], how: str = "left"
) -> DataFrame:
    """Join ``df`` to each lookup on its join key, salting hot keys to avoid skew.

    Rows with a hot or null key are spread across salt buckets, and only the lookup rows for those
    keys are replicated to every bucket. Spark still broadcasts small lookups.
    ``how`` may be inner, left, left_semi or left_anti.
    """
    num_buckets = max(SALT_BUCKETS, shuffle_partition_count(df))
    # Hashing the partition ID spreads duplicate rows while keeping salts stable on task retries.
    salt = pmod(F.hash(spark_partition_id(), *df.columns), lit(num_buckets))
    joined = df.withColumn("_spread", salt)
    for key, hot_values in find_hot_keys(df, list(lookups)).items():
        needs_salt = isnull(key) | col(key).isin(hot_values)
        salt_values = sequence(lit(0), when(needs_salt, num_buckets - 1).otherwise(0))
        salted = joined.withColumn(
            "_lane", when(needs_salt, col("_spread")).otherwise(0)
        )
        joined = salted.join(
            lookups[key].withColumn("_lane", explode(salt_values)), [key, "_lane"], how
        )
    return joined.select(*dict.fromkeys([*df.columns, *joined.columns])).drop(
        "_spread", "_lane"
    )
