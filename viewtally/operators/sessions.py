"""Sessionization: grouping each viewer's views into sessions separated by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from viewtally.functions.dates import elapsed_units, view_end
from viewtally.operators.skew import split_hot_keys
from viewtally.workspace import materialize

# A view opens a new session if it starts more than this long after all earlier ones have ended.
SESSION_GAP_SECONDS = 1800

# If corrupt durations overflow a sum, cap it at the maximum long value instead of failing the job.
_MAX_SECONDS = 2**63 - 1


def build_partial_sessions(
    views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate each viewer's views into fixed time slots of ``gap_seconds``.

    Views that start in the same slot always belong to the same session. A plain aggregation
    therefore reduces even the most active account to at most one row per slot.
    """
    return (
        _to_single_view_sessions(views, gap_seconds)
        .groupBy("user_id", "slot")
        .agg(*_session_aggregates())
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge partial or previously computed sessions into complete sessions."""
    return (
        _assign_session_numbers(partial_sessions, gap_seconds)
        .groupBy("user_id", "session")
        .agg(*_session_aggregates())
        .drop("session")
    )


def sessionize(views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return one row per session with its start, end, views, watched seconds and distinct titles.

    Regular viewers' views are sorted directly, which takes one shuffle. For hot accounts, sessions
    are numbered on per-slot aggregates and joined back to each slot's titles, so that even a
    session lasting for months is never collected into one task.
    """
    regular_views, hot_views = split_hot_keys(
        _to_single_view_sessions(views, gap_seconds), "user_id"
    )
    slot_titles = materialize(
        hot_views.groupBy("user_id", "slot", "title").agg(*_session_aggregates())
    )
    slots = _assign_session_numbers(
        slot_titles.groupBy("user_id", "slot").agg(*_session_aggregates()), gap_seconds
    )
    session_titles = slot_titles.join(
        slots.select("user_id", "slot", "session"), ["user_id", "slot"]
    )
    return _aggregate_sessions_with_titles(
        _assign_session_numbers(regular_views, gap_seconds)
    ).union(_aggregate_sessions_with_titles(session_titles))


def _aggregate_sessions_with_titles(sessionized: DataFrame) -> DataFrame:
    title_count = expr("count(DISTINCT title) AS titles")
    return (
        sessionized.groupBy("user_id", "session")
        .agg(*_session_aggregates(), title_count)
        .drop("session")
    )


def _to_single_view_sessions(views: DataFrame, gap_seconds: int) -> DataFrame:
    """Convert each view with a non-null ``user_id`` into a single-view session."""
    return views.filter("user_id IS NOT NULL").withColumns(
        {
            "slot": elapsed_units("first_event", f"{gap_seconds} SECONDS"),
            "session_start": col("first_event"),
            "session_end": view_end(),
            "views": expr("1L"),
            "watched_seconds": expr("greatest(duration, 0)"),
        }
    )


def _session_aggregates() -> list[Column]:
    return [
        expr("min(session_start) AS session_start"),
        expr("max(session_end) AS session_end"),
        expr("sum(views) AS views"),
        expr(f"coalesce(try_sum(watched_seconds), {_MAX_SECONDS}) AS watched_seconds"),
    ]


def _assign_session_numbers(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Assign a per-viewer ``session`` number to each partial session."""
    window_prefix = (
        "PARTITION BY user_id ORDER BY session_start ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    latest_end = f"max(session_end) OVER ({window_prefix} AND 1 PRECEDING)"
    is_new_session = f"session_start > {latest_end} + INTERVAL {gap_seconds} SECONDS"
    return partial_sessions.withColumn("opens", expr(is_new_session)).withColumn(
        "session",
        expr("count_if(opens) OVER (PARTITION BY user_id ORDER BY session_start)"),
    )
