"""Exact distinct viewer counts over trailing windows, computed for all days at once.

Distinct counts are not additive across days, and replicating each viewer into every window they
fall in multiplies the shuffle size. Instead, each viewer is counted on their *latest* active day
in a window. An active day remains the latest until the viewer's next one, so every window can be
computed from viewer counts grouped by day and gap to the next active day (a few rows per day).
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from viewtally.functions.measures import ratio, sum_columns
from viewtally.operators.grids import day_grid, fill_grid
from viewtally.operators.kpis import (
    sum_additive_counts,
    with_view_ratios,
    with_viewer_ratios,
)
from viewtally.periods import Period

# Days of view history required before each report date.
CHURN_LOOKBACK = 13
STICKINESS_LOOKBACK = 30


class TrailingWindow(NamedTuple):
    """A window of ``length`` days that ends ``lag`` days before the report date."""

    length: int
    lag: int = 0


def active_days(views: DataFrame) -> DataFrame:
    """Return one row per viewer and active day."""
    return views.select("day", "user_id").filter("user_id IS NOT NULL").distinct()


def trailing_reach(
    viewer_days: DataFrame, period: Period, windows: Mapping[str, TrailingWindow]
) -> DataFrame:
    """Count distinct viewers in each trailing window for every day in ``period``.

    ``viewer_days`` must have one row per ``user_id`` and ``day`` and cover the windows' full
    lookback. This limits skew, since even the busiest account has at most one row per day. Any
    other columns are summed per day.
    """
    lookback_days = max(window.length + window.lag for window in windows.values())
    measure_cols = [
        column for column in viewer_days.columns if column not in ("day", "user_id")
    ]
    next_day_sql = "lead(day) OVER (PARTITION BY user_id ORDER BY day)"
    gap_counts = (
        viewer_days.withColumn(
            "gap", expr(f"least(datediff({next_day_sql}, day), {lookback_days})")
        )
        .groupBy("day", "gap")
        .agg(expr("count(user_id) AS people"), *sum_columns(*measure_cols))
    )
    daily_aggs = [
        f"sum(if(age = 0, {column}, 0)) AS {column}" for column in measure_cols
    ]
    reach_aggs = [
        f"sum(if(age >= {lag} AND age < {lag} + least(gap, {length}), people, 0)) AS `{name}`"
        for name, (length, lag) in windows.items()
    ]
    daily_metrics = (
        gap_counts.withColumn("age", expr(f"explode(sequence(0, {lookback_days - 1}))"))
        .groupBy(expr("date_add(day, age) AS day"))
        .agg(*map(expr, daily_aggs + reach_aggs))
    )
    return fill_grid(day_grid(viewer_days.sparkSession, period), ["day"], daily_metrics)


def weekly_churn(viewer_days: DataFrame, period: Period) -> DataFrame:
    """Count trailing-week, previous-week and lapsed viewers for each day.

    ``hibernation`` is the share of the previous week's viewers who were inactive this week.
    """
    windows = {
        "weekly_active_users": TrailingWindow(7),
        "previous_users": TrailingWindow(7, lag=7),
        "fortnight_users": TrailingWindow(14),
    }
    return (
        trailing_reach(viewer_days, period, windows)
        .withColumn("lapsed_users", expr("fortnight_users - weekly_active_users"))
        .withColumn("hibernation", ratio("lapsed_users", "previous_users"))
        .drop("fortnight_users")
    )


def daily_audience(views: DataFrame, period: Period) -> DataFrame:
    """Compute daily audience metrics and ``weekly_churn`` in one pass over the views."""
    is_viewer = expr("if(user_id IS NULL, 0, 1)")
    viewer_days = sum_additive_counts(views, ["day", "user_id"]).withColumn(
        "viewers", is_viewer
    )
    daily_metrics = with_viewer_ratios(
        with_view_ratios(weekly_churn(viewer_days, period))
    )
    return daily_metrics.withColumnRenamed("viewers", "daily_active_users")


def stickiness(views: DataFrame, period: Period) -> DataFrame:
    """Compute the share of the previous 30 days' viewers who returned on each day."""
    windows = {
        "daily_viewers": TrailingWindow(1),
        "month_viewers": TrailingWindow(STICKINESS_LOOKBACK, lag=1),
        "either": TrailingWindow(STICKINESS_LOOKBACK + 1),
    }
    return (
        trailing_reach(active_days(views), period, windows)
        .withColumn("returning_viewers", expr("daily_viewers + month_viewers - either"))
        .withColumn("stickiness", ratio("returning_viewers", "month_viewers"))
        .select(
            "day", "daily_viewers", "month_viewers", "returning_viewers", "stickiness"
        )
    )
