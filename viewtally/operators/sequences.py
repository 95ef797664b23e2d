"""Viewing sequence analysis: title transitions, episode continuation and catch-up viewing.

A single account may hold a large share of all views and must not be sorted in one task. Its views
are sorted within time buckets, which are then linked using only one or two rows per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    desc,
    expr,
    lead,
    row_number,
    struct,
)

from viewtally.functions.dates import elapsed_units
from viewtally.functions.measures import finished, ratio
from viewtally.operators.skew import salted_lookup_join, split_hot_keys
from viewtally.workspace import materialize

# Consecutive views count as a transition only if they start within this many seconds of each other.
MAX_TRANSITION_SECONDS = 7200

# An on-demand view counts as a catch-up only within this many days of the live view.
CATCH_UP_DAYS = 7


def title_starts(views: DataFrame) -> DataFrame:
    """Select the user, start time and title of each view, dropping rows where any is null."""
    return views.select("user_id", "first_event", "title").dropna()


def title_moves(
    views: DataFrame, within_seconds: int = MAX_TRANSITION_SECONDS
) -> DataFrame:
    """Return one row per direct transition by a viewer from one title to a different one."""
    regular_starts, hot_starts = split_hot_keys(title_starts(views), "user_id")
    return (
        regular_starts.withColumn("next", _next_start("user_id"))
        .unionByName(_with_next_start_by_hour(hot_starts))
        .filter("next.title != title")
        .filter(f"next.first_event <= first_event + INTERVAL {within_seconds} SECONDS")
        .selectExpr("user_id", "title AS from_title", "next.title AS to_title")
    )


def _start_order_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy("first_event", "title")


def _next_start(*partition_cols: str) -> Column:
    return lead(struct("first_event", "title")).over(
        _start_order_window(*partition_cols)
    )


def _with_next_start_by_hour(starts: DataFrame) -> DataFrame:
    """Add each viewer's ``next`` start, partitioning by user and hour to limit the sort size.

    A second window links the hours: the first and last start of every hour share one partition per
    user (a null ``lane``), while all other rows stay partitioned by hour.
    """
    hour_keys = ("user_id", "clock_hour")
    return (
        starts.distinct()
        .withColumn("clock_hour", elapsed_units("first_event", "1 HOUR"))
        .withColumns(
            {
                "next": _next_start(*hour_keys),
                "place": row_number().over(_start_order_window(*hour_keys)),
            }
        )
        .withColumn("lane", expr("if(place = 1 OR next IS NULL, NULL, clock_hour)"))
        .select(
            *starts.columns,
            coalesce("next", _next_start("user_id", "lane")).alias("next"),
        )
    )


def aggregate_transitions(
    views: DataFrame, within_seconds: int = MAX_TRANSITION_SECONDS
) -> DataFrame:
    """Compute each title pair's ``moves``, ``viewers`` and ``share`` of ``from_title``'s moves."""
    counts = materialize(
        title_moves(views, within_seconds)
        .groupBy("from_title", "to_title")
        .agg(expr("count(*) AS moves"), expr("count(DISTINCT user_id) AS viewers"))
    )
    totals = counts.groupBy("from_title").agg(expr("sum(moves) AS total"))
    with_totals = salted_lookup_join(counts, {"from_title": totals})
    return with_totals.select(*counts.columns, ratio("moves", "total").alias("share"))


def episode_continuation(views: DataFrame) -> DataFrame:
    """Count each episode's viewers, those who finished it and those who continued to the next."""
    episode_keys = ["title", "season", "episode"]
    season_window = "OVER (PARTITION BY title, season, user_id ORDER BY episode)"
    continued_expr = f"lead(episode) {season_window} - 1 = episode AND lead(latest) {season_window} > earliest"
    return (
        views.dropna(subset=[*episode_keys, "user_id"])
        .groupBy(*episode_keys, "user_id")
        .agg(
            expr("min(first_event) AS earliest"),
            expr("max(first_event) AS latest"),
            bool_or(finished()).alias("finished"),
        )
        .withColumn("went_on", expr(continued_expr))
        .groupBy(*episode_keys)
        .agg(
            expr("count(*) AS viewers"),
            expr("count_if(finished) AS finishers"),
            expr("count_if(went_on) AS continued"),
        )
        .withColumn("continue_rate", ratio("continued", "viewers"))
    )


def catch_ups(starts: DataFrame, within_days: int = CATCH_UP_DAYS) -> DataFrame:
    """Match every live start with the same viewer's next on-demand start of that title.

    ``starts`` has ``user_id``, ``title``, ``first_event`` and ``is_live``. This is an as-of join
    implemented as a running minimum, which avoids a many-to-many join of live and on-demand starts.
    Starts are sorted within hourly partitions, where an extra row carries the earliest on-demand
    start from any later hour.
    """
    user_title_keys = ["user_id", "title"]
    hour_keys = ["user_id", "title", "clock_hour"]
    first_on_demand = expr("min(if(is_live, NULL, first_event))")
    bucketed_starts = starts.withColumn(
        "clock_hour", elapsed_units("first_event", "1 HOUR")
    )
    lookahead_starts = (
        bucketed_starts.groupBy(*hour_keys)
        .agg(first_on_demand.alias("earliest"), expr("bool_or(is_live) AS has_live"))
        .withColumn(
            "first_event",
            F.min("earliest").over(
                _following_rows_window(user_title_keys, "clock_hour")
            ),
        )
        .filter("has_live AND first_event IS NOT NULL")
        .selectExpr(*hour_keys, "first_event", "false AS is_live")
    )
    return (
        bucketed_starts.unionByName(lookahead_starts)
        .withColumn(
            "caught_up_at",
            first_on_demand.over(
                _following_rows_window(hour_keys, "first_event", "is_live")
            ),
        )
        .filter(
            f"is_live AND caught_up_at <= first_event + INTERVAL {within_days} DAYS"
        )
        .selectExpr("user_id", "title", "first_event AS live_at", "caught_up_at")
        .distinct()
    )


def _following_rows_window(
    partition_cols: Sequence[str], *order_cols: str
) -> WindowSpec:
    """Return a window over all following rows, expressed as a running frame in descending order."""
    descending_window = Window.partitionBy(*partition_cols).orderBy(
        *map(desc, order_cols)
    )
    return descending_window.rowsBetween(Window.unboundedPreceding, -1)
