"""Data quality checks: completeness, referential integrity and volume anomalies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from viewtally.functions.dates import explode_days
from viewtally.functions.measures import ratio
from viewtally.operators.rankings import count_views
from viewtally.operators.records import union_all
from viewtally.operators.tags import unpivot_tags
from viewtally.periods import Period

# Each day is compared with the same weekday in this many preceding weeks.
BASELINE_WEEKS = 4


class ForeignKeyCheck(NamedTuple):
    """A foreign key column in the views and the lookup table it references by the same name."""

    key: str
    table: DataFrame


def count_non_null(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count non-null values per group and field in a single pass."""
    counts = df.groupBy(*by).agg(
        expr("count(*) AS row_count"), *(expr(f"count(`{f}`) AS `{f}`") for f in fields)
    )
    return counts.unpivot([*by, "row_count"], list(fields), "field", "present").select(
        *by,
        "field",
        "row_count",
        "present",
        ratio("present", "row_count").alias("present_share"),
    )


def find_missing_keys(
    views: DataFrame, checks: Mapping[str, ForeignKeyCheck]
) -> DataFrame:
    """Return foreign keys missing from their lookup table, with view count and first day seen."""
    key_cols = {name: col(check.key) for name, check in checks.items()}
    referenced_keys = (
        unpivot_tags(views, key_cols, keep=["day"])
        .groupBy(expr("tag AS lookup"), expr("tag_value AS missing_key"))
        .agg(expr("count(*) AS views"), expr("min(day) AS first_seen"))
    )
    lookup_keys = union_all(
        table.select(lit(name).alias("lookup"), col(key).alias("missing_key"))
        for name, (key, table) in checks.items()
    )
    return referenced_keys.join(lookup_keys, ["lookup", "missing_key"], "left_anti")


def detect_volume_anomalies(
    views: DataFrame,
    tag: str,
    period: Period,
    drop_ratio: float = 0.5,
    spike_ratio: float = 1.5,
) -> DataFrame:
    """Flag daily drops and spikes per tag value against the same weekday's recent median."""
    prior_counts_sql = f"transform(sequence(1, {BASELINE_WEEKS}), n -> coalesce(counts[day - 7 * n], 0))"
    median_sql = (
        f"(earlier[{(BASELINE_WEEKS - 1) // 2}] + earlier[{BASELINE_WEEKS // 2}]) / 2"
    )
    flag_sql = f"""CASE WHEN views < {drop_ratio} * baseline THEN 'drop'
                    WHEN views > {spike_ratio} * baseline THEN 'spike' ELSE 'normal' END"""
    return (
        count_views(views.dropna(subset=[tag]), tag, "day")
        .groupBy(tag)
        .agg(expr("map_from_entries(collect_list((day, views))) AS counts"))
        .withColumn("day", explode_days(period))
        .withColumn("earlier", expr(f"sort_array({prior_counts_sql})"))
        .selectExpr(
            f"`{tag}`",
            "day",
            "coalesce(counts[day], 0) AS views",
            f"{median_sql} AS baseline",
        )
        .withColumn("flag", expr(flag_sql))
    )
