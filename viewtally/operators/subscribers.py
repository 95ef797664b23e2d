"""Subscriber base metrics: growth, tiers and add-ons.

``conform_subscribers`` produces the ``users`` DataFrame that all other operators take.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count_if,
    expr,
    get,
    lit,
    map_from_arrays,
)

from viewtally.functions.measures import ratio
from viewtally.functions.text import addon_label
from viewtally.operators.grids import day_grid, fill_grid, value_grid
from viewtally.operators.kpis import with_share
from viewtally.periods import Period
from viewtally.settings import TIERS

UNKNOWN_TIER = "unknown"


def conform_subscribers(
    subscribers: DataFrame, tiers: Sequence[str] = TIERS
) -> DataFrame:
    """Deduplicate subscriber records to one row per user, resolving conflicting values.

    Each row has the earliest ``first_activity``, the highest known ``tier`` or null, the sorted
    union of the ``addons``, and the number of ``source_rows``.
    """
    tier_order = lit(list(tiers))
    max_tier_rank = F.max(array_position(tier_order, col("basic_package")))
    distinct_addons = (
        "array_distinct(array_compact(flatten(collect_set(additional_package))))"
    )
    return (
        subscribers.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            expr("min(first_activity) AS first_activity"),
            get(tier_order, max_tier_rank.cast("int") - 1).alias("tier"),
            expr(f"sort_array({distinct_addons}) AS addons"),
            expr("count(*) AS source_rows"),
        )
    )


def subscriber_growth(users: DataFrame, period: Period) -> DataFrame:
    """Count trailing-week ``new_users`` and cumulative ``total_users`` for each day."""
    first_day = f"DATE '{period.start}'"
    last_day = f"DATE '{period.last_day}'"
    counts = (
        users.filter(Period(end=period.end).contains("first_activity"))
        .groupBy(expr(f"greatest(date(first_activity), {first_day} - 7) AS joined"))
        .agg(expr("count(*) AS users"))
        .withColumn(
            "day", expr(f"explode(sequence(greatest(joined, {first_day}), {last_day}))")
        )
        .groupBy("day")
        .agg(
            expr("sum(if(datediff(day, joined) < 7, users, 0)) AS new_users"),
            expr("sum(users) AS total_users"),
        )
    )
    return fill_grid(day_grid(users.sparkSession, period), ["day"], counts)


def users_by_tier(users: DataFrame, tiers: Sequence[str] = TIERS) -> DataFrame:
    """Count subscribers per tier, including a row for those whose tier is unknown."""
    counts = (
        users.fillna(UNKNOWN_TIER, ["tier"])
        .groupBy("tier")
        .agg(expr("count(*) AS subscriber_count"))
    )
    grid = value_grid(users.sparkSession, "tier", [*tiers, UNKNOWN_TIER])
    return fill_grid(grid, ["tier"], with_share(counts, "subscriber_count"))


def addons_by_tier(users: DataFrame, tiers: Sequence[str] = TIERS) -> DataFrame:
    """Count subscribers per add-on combination, pivoted to one column per tier."""
    return (
        users.filter("tier IS NOT NULL")
        .groupBy(addon_label("addons").alias("addon"))
        .agg(*(_count_in_tier(tier).alias(tier.lower()) for tier in tiers))
    )


def users_by_addons(users: DataFrame) -> DataFrame:
    """Count subscribers per add-on combination, excluding those with no add-ons."""
    counts = (
        users.filter("size(addons) > 0")
        .groupBy(addon_label("addons").alias("addon"))
        .agg(expr("count(*) AS subscriber_count"))
    )
    return with_share(counts, "subscriber_count")


def tier_mix(
    views: DataFrame,
    users: DataFrame,
    by: Sequence[str] = (),
    tiers: Sequence[str] = TIERS,
) -> DataFrame:
    """Count subscribers who watched (``audience``) and did not (``others``) per group and tier.

    Each share is relative to all given users in that segment, including those without a tier.
    Viewers who are not subscribers are excluded from both segments.
    """

    def count_tiers(
        df: DataFrame, group_cols: Sequence[str], count_col: str
    ) -> DataFrame:
        tier_counts = map_from_arrays(
            lit(list(tiers)), array(*map(_count_in_tier, tiers))
        )
        return (
            df.groupBy(*group_cols)
            .agg(
                tier_counts.alias("per_tier"),
                expr(f"count(subscribed) AS all_{count_col}"),
            )
            .selectExpr(
                *group_cols,
                f"explode(per_tier) AS (tier, {count_col})",
                f"all_{count_col}",
            )
        )

    subscribers = users.selectExpr("user_id", "tier", "true AS subscribed")
    viewers = (
        views.select(*by, "user_id").distinct().join(subscribers, "user_id", "left")
    )
    return (
        count_tiers(viewers, by, "audience")
        .join(broadcast(count_tiers(subscribers, (), "base")), "tier")
        .withColumn("others", expr("base - audience"))
        .withColumn("audience_share", ratio("audience", "all_audience"))
        .withColumn("others_share", ratio("others", expr("all_base - all_audience")))
        .select(*by, "tier", "audience", "others", "audience_share", "others_share")
    )


def _count_in_tier(tier: str) -> Column:
    return count_if(col("tier") == tier)
