"""View, viewer, viewing time and completion KPIs for any grouping."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from viewtally.functions.dates import HOURS
from viewtally.functions.measures import (
    ADDITIVE_MEASURES,
    minutes_per,
    ratio,
    sum_columns,
    whole_minutes,
)
from viewtally.operators.gathering import repartition_by_viewer, viewer_group_columns
from viewtally.operators.grids import explode_values
from viewtally.operators.skew import shuffle_partition_count


def sum_additive_counts(views: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum ``ADDITIVE_MEASURES`` per group. Seconds stay null where no duration is known."""
    return views.groupBy(*by).agg(
        *(expr(f"sum({measure}) AS {measure}") for measure in ADDITIVE_MEASURES)
    )


def sum_by_grouping_sets(
    views: DataFrame,
    by: Sequence[str],
    first_keys: Sequence[str],
    second_keys: Sequence[str],
) -> DataFrame:
    """Sum additive measures over ``by + first_keys`` and ``by + second_keys`` in one pass.

    ``is_first`` identifies each row's grouping set. The other set's columns are null.
    """
    # Native grouping sets would shuffle the expanded rows even if already partitioned by ``by``.
    expanded = views.withColumn("is_first", expr("explode(array(true, false))"))
    masked_keys = {
        **{column: expr(f"if(is_first, `{column}`, NULL)") for column in first_keys},
        **{column: expr(f"if(is_first, NULL, `{column}`)") for column in second_keys},
    }
    group_keys = [*by, *first_keys, *second_keys]
    totals = sum_additive_counts(
        expanded.withColumns(masked_keys), [*group_keys, "is_first"]
    )
    return totals.select(*group_keys, *ADDITIVE_MEASURES, "is_first")


def view_totals(views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the metrics that need no viewer ids, shuffling only one row per group and task.

    Returns ``ADDITIVE_MEASURES``, ``total_minutes`` and ``completion_ratio`` (completed views
    divided by views with a known runtime).
    """
    return with_view_ratios(views.groupBy(*by).agg(*sum_columns(*ADDITIVE_MEASURES)))


def audience_kpis(views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``view_totals`` plus exact distinct ``viewers`` and per-viewer averages.

    A view without a user counts as a view but never as a viewer. Unlike ``minutes_per_user``,
    ``user_minutes`` uses only views whose user and duration are both known.
    """
    totals = (
        sum_additive_counts(views, [*by, *viewer_group_columns(views)])
        .groupBy(*by)
        .agg(
            *sum_columns(*ADDITIVE_MEASURES),
            expr("count(user_id) AS viewers"),
            expr(
                "try_divide(sum(total_seconds) FILTER (WHERE user_id IS NOT NULL),"
                " 60 * count(user_id, total_seconds)) AS user_minutes"
            ),
        )
    )
    return with_viewer_ratios(with_view_ratios(totals))


def with_view_ratios(totals: DataFrame) -> DataFrame:
    """Add the metrics derived from ``ADDITIVE_MEASURES`` alone."""
    return totals.withColumns(
        {
            "total_minutes": expr("total_seconds / 60"),
            "completion_ratio": ratio("completed_views", "views_with_runtime"),
        }
    )


def with_viewer_ratios(totals: DataFrame) -> DataFrame:
    """Add average minutes, views and completions per viewer."""
    return totals.withColumns(
        {
            "minutes_per_user": minutes_per("total_seconds", "viewers"),
            "views_per_user": ratio("started_views", "viewers"),
            "completions_per_user": ratio("completed_views", "viewers"),
        }
    )


def count_genres(views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the distinct categories viewed in each group."""
    return views.groupBy(*by).agg(expr("count(DISTINCT category) AS genres"))


def with_share(counts: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add each row's ``share`` of its group's total. Intended for pre-aggregated input."""
    if by:
        total = F.sum(value_col).over(Window.partitionBy(*by))
    else:
        total = counts.select(F.sum(value_col)).scalar()
    return counts.withColumn("share", ratio(value_col, total))


def subtotals(
    views: DataFrame, dimensions: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Compute totals and exact distinct viewers for every subset of ``dimensions`` (a cube).

    ``level`` has one digit per dimension, 1 if the row is grouped by it, which distinguishes a
    subtotal from a null value. Views are repartitioned by viewer into ``num_partitions`` and
    pre-aggregated before being exploded to every level, so the exploded rows are aggregated
    within their partition and never shuffled.
    """
    levels = ["".join(digits) for digits in product("01", repeat=len(dimensions))]
    masked_dimensions = {
        column: expr(f"if(substring(level, {position}, 1) = '1', `{column}`, NULL)")
        for position, column in enumerate(dimensions, start=1)
    }
    repartitioned = repartition_by_viewer(
        views, dimensions, num_partitions or shuffle_partition_count(views)
    )
    expanded = (
        sum_additive_counts(
            repartitioned, [*dimensions, *viewer_group_columns(repartitioned)]
        )
        .withColumn("level", explode_values(levels))
        .withColumns(masked_dimensions)
    )
    return audience_kpis(expanded, ["level", *dimensions])


def roll_up_days(daily: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up stored daily rows. Ratios are recomputed, since averaging daily ratios is wrong."""
    hourly_sums = ", ".join(f"sum(hour_of_day[{hour}])" for hour in HOURS)
    totals = daily.groupBy(*by).agg(
        *sum_columns(*ADDITIVE_MEASURES),
        expr(f"array({hourly_sums}) AS hour_of_day"),
        expr("sum(daily_active_users) AS viewer_days"),
        expr("max(daily_active_users) AS peak_daily_users"),
    )
    return with_view_ratios(totals)


def lifetime_totals(weekly: DataFrame, by: Sequence[str], weekday: int) -> DataFrame:
    """Compute lifetime views and whole minutes from the stored weekly rows.

    Only weeks ending on ``weekday`` are included. These cannot overlap, so no day is counted
    twice even if the table also contains weeks with different boundaries.
    """
    return (
        weekly.filter(f"weekday(week_end) = {int(weekday)}")
        .groupBy(*by)
        .agg(
            expr("sum(started_views) AS lifetime_views"), *sum_columns("total_seconds")
        )
        .select(
            *by,
            "lifetime_views",
            whole_minutes("total_seconds").alias("lifetime_minutes"),
        )
    )
