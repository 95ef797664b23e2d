"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from viewtally.llm.columns import unique_column_name

# Target rows per salt bucket. Only the largest MAX_HOT_GROUPS groups are salted, so any group
# beyond that limit holds at most 1 / MAX_HOT_GROUPS of the rows.
LANE_ROWS = 20_000
MAX_HOT_GROUPS = 100_000

# Maximum number of 8-byte key hashes to broadcast; the resulting table takes about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000


def skew_join_groups(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``groups`` on ``key``, salting hot keys with a hash of ``salt_by``.

    ``groups`` must be materialized and have one row per ``key``. Its ``size`` column holds the
    group's row count and is dropped from the result. ``how`` must be inner or left.
    """
    salt_col = unique_column_name(df, "lane")
    num_buckets = greatest(ceil(col("size") / LANE_ROWS), lit(1))
    large_groups = groups.filter(col("size") > LANE_ROWS).orderBy(desc("size"), key)
    hot_keys = broadcast(
        large_groups.limit(MAX_HOT_GROUPS).select(key, num_buckets.alias(salt_col))
    )
    salted_df = df.join(hot_keys, key, "left").withColumn(
        salt_col, pmod(xxhash64(salt_by), coalesce(salt_col, lit(1)))
    )
    replicated_groups = groups.withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    ).drop("size")
    return salted_df.join(replicated_groups, [key, salt_col], how).drop(salt_col)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop rows that cannot match ``keys_df`` to reduce the shuffle in a later inner join.

    ``keys_df`` must be materialized. If it has at most ``MAX_BROADCAST_KEYS`` rows, ``df`` is
    filtered with a broadcast semi join. Otherwise ``df`` is returned unchanged, and the later join
    drops unmatched rows after its shuffle.
    """
    if keys_df.count() > MAX_BROADCAST_KEYS:
        return df
    hash_col = unique_column_name(df, "hash")
    key_hashes = broadcast(keys_df.select(xxhash64(key).alias(hash_col)))
    return df.join(key_hashes, xxhash64(key) == col(hash_col), "left_semi")
