"""Approximate metrics from sketches whose size is independent of the number of views or viewers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from viewtally.functions.measures import ratio
from viewtally.operators.grids import day_grid, fill_grid
from viewtally.periods import Period, Weeks

# Frequent-items sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def _viewer_hash() -> Column:
    # Sketches ignore empty strings, so hash the IDs to ensure that an empty user ID is counted.
    return expr("if(user_id IS NULL, NULL, xxhash64(user_id))")


def build_audience_sketches(
    views: DataFrame, by: Sequence[str], precision: int = 14
) -> DataFrame:
    """Compute exact ``started_views`` and a mergeable HyperLogLog ``audience`` sketch per group.

    A sketch has at most 2^precision bytes and a standard error of 1.04 / sqrt(2^precision).
    """
    return views.groupBy(*by).agg(
        expr("sum(started_views) AS started_views"),
        hll_sketch_agg(_viewer_hash(), precision).alias("audience"),
    )


def estimate_reach(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up sketches to a coarser grain, summing views and estimating distinct ``viewers``."""
    return sketches.groupBy(*by).agg(
        expr("sum(started_views) AS started_views"),
        expr("hll_sketch_estimate(hll_union_agg(audience)) AS viewers"),
    )


def estimate_running_reach(daily_sketches: DataFrame, period: Period) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct viewers for each day in ``period``.

    ``daily_sketches`` has one sketch per day, so the windows process at most one row per day.
    """

    def reach_expr(preceding_rows: int | str) -> str:
        merged_sketch = f"hll_union_agg(audience) OVER (ORDER BY day ROWS {preceding_rows} PRECEDING)"
        return f"hll_sketch_estimate({merged_sketch})"

    return fill_grid(
        day_grid(daily_sketches.sparkSession, period), ["day"], daily_sketches
    ).selectExpr(
        "day",
        "started_views",
        "coalesce(hll_sketch_estimate(audience), 0) AS daily_viewers",
        f"{reach_expr(6)} AS weekly_viewers",
        f"{reach_expr('UNBOUNDED')} AS total_viewers",
    )


def estimate_churn(
    views: DataFrame, tag: str, weeks: Weeks, precision: int = 14
) -> DataFrame:
    """Estimate weekly churn per tag value.

    Uses theta sketches because, unlike HyperLogLog, they support set difference.
    """
    audiences = (
        views.dropna(subset=[tag, "user_id"])
        .groupBy(tag, "week_end")
        .agg(theta_sketch_agg(_viewer_hash(), precision).alias("audience"))
    )
    week_window = f"OVER (PARTITION BY `{tag}` ORDER BY week_end)"
    next_week_audience = f"if(lead(week_end) {week_window} = week_end + 7, lead(audience) {week_window}, NULL)"
    lapsed_count = "least(theta_sketch_estimate(theta_difference(audience, following)), previous_viewers)"
    return (
        audiences.withColumn("following", expr(next_week_audience))
        .withColumn("previous_viewers", theta_sketch_estimate("audience"))
        .withColumn("lapsed_viewers", expr(lapsed_count))
        .select(
            expr("week_end + 7 AS week_end"), tag, "previous_viewers", "lapsed_viewers"
        )
        .filter(f"week_end <= DATE '{weeks.last_end}'")
        .withColumn("hibernation", ratio("lapsed_viewers", "previous_viewers"))
    )


def duration_percentiles(
    views: DataFrame,
    by: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Count valid durations and estimate their percentiles (``p50`` etc.) per group."""
    estimates = percentile_approx(
        "duration",
        [percentile / 100 for percentile in percentiles],
        math.ceil(1 / rank_error),
    )
    percentile_exprs = [
        f"estimates[{index}] AS p{percentile}"
        for index, percentile in enumerate(percentiles)
    ]
    return (
        views.filter("duration >= 0")
        .groupBy(*by)
        .agg(expr("count(*) AS views"), estimates.alias("estimates"))
        .selectExpr(*by, "views", *percentile_exprs)
    )


def heavy_hitters(views: DataFrame, tag: str, min_share: float) -> DataFrame:
    """Return all tag values with at least ``min_share`` of the views, and none below half of that.

    Each task keeps a frequent-items sketch of 20 / ``min_share`` counters, which bounds the error
    of a count to a fifth of ``min_share``.
    """
    num_counters = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(summary, {num_counters}), {top_k})"
    )
    return (
        views.dropna(subset=[tag])
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(`{tag}`, {num_counters}) AS summary"),
            expr("count(*) AS views"),
        )
        # Group by a constant: on empty input, a global aggregate would try to merge zero sketches.
        .groupBy(lit(tag))
        .agg(expr(f"{top_k_expr} AS leaders"), expr("sum(views) AS total_views"))
        .selectExpr(f"inline(leaders) AS (`{tag}`, views)", "total_views")
        .filter(f"views >= {0.75 * min_share} * total_views")
    )
