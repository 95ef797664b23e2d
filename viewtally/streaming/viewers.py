"""Viewer-level tables, updated incrementally and corrected for late-arriving views."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from viewtally.functions.measures import sum_columns
from viewtally.operators.filters import in_segment
from viewtally.operators.loyalty import Loyalty, long_views
from viewtally.operators.rankings import top_k
from viewtally.operators.sequences import CATCH_UP_DAYS, catch_ups
from viewtally.operators.sessions import (
    SESSION_GAP_SECONDS,
    merge_partial_sessions,
    build_partial_sessions,
)
from viewtally.periods import DaySet, Period
from viewtally.settings import LIVE, ON_DEMAND, REPORTING_SPAN
from viewtally.sources.inputs import Inputs
from viewtally.sources.tables import TableSpec
from viewtally.streaming.deliveries import DeliveryStream
from viewtally.workspace import materialize

# Partition by session end, since a view cannot extend a session that ended long before it.
SESSIONS = TableSpec(
    "live/sessions", ["user_id", "session_start"], "session_end", grain="week"
)
LOYAL_VIEWERS = TableSpec("live/engaged_audience", key=["title", "user_id"])
ALERTS = TableSpec("live/hibernation_alerts", key=["user_id"])
CATCH_UPS = TableSpec(
    "live/catch_ups", key=["user_id", "title", "live_at"], dated_by="live_at"
)


def stream_viewing_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pause: int = SESSION_GAP_SECONDS,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Incrementally sessionize views, merging sessions that a late view connects.

    Sessions merge with new views the same way views merge with each other, so the stored sessions
    are the only state. Each micro-batch considers only the sessions of its own viewers.
    """
    sessions = SESSIONS.at(spark, out_dir)

    def process_batch(views_df: DataFrame, batch_id: int) -> None:
        partials_df = materialize(build_partial_sessions(views_df, pause).drop("slot"))
        earliest_day = min(
            DaySet.of(partials_df, "session_start").days, default=span.end
        )
        lookback_period = Period(earliest_day - timedelta(days=pause // 86_400 + 1))
        old_df = materialize(
            sessions.matching(partials_df, ["user_id"], lookback_period)
        )
        sessions.patch(
            old_df, merge_partial_sessions(partials_df.union(old_df), pause), batch_id
        )

    columns = ["user_id", "duration"]
    deliveries = DeliveryStream(Inputs(spark, data_dir, span), sessions, columns)
    deliveries.drain(deliveries.views(), process_batch)
    return sessions.read()


def stream_engaged_audience(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    loyalty: Loyalty = Loyalty(),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Incrementally update each title's loyal viewers and the time at which they qualified.

    A state table holds the long view count per title and viewer, and only the earliest few start
    times, since no later view can be the qualifying one. Each micro-batch patches its own keys.
    """
    loyal_viewers = LOYAL_VIEWERS.at(spark, out_dir)
    key = LOYAL_VIEWERS.key
    min_views = loyalty.views + 1
    deliveries = DeliveryStream(
        Inputs(spark, data_dir, span), loyal_viewers, [*key, "duration"]
    )
    state_table = deliveries.ledger()

    def select_loyal(state_df: DataFrame) -> DataFrame:
        qualified_df = state_df.filter(f"long_views >= {min_views}")
        return qualified_df.selectExpr(
            *key, f"earliest[{min_views - 1}] AS qualified_at", "long_views"
        )

    def process_batch(views_df: DataFrame, batch_id: int) -> None:
        counts_df = views_df.groupBy(*key).agg(expr("count(*) AS long_views"))
        first_views_df = top_k(
            views_df, "first_event", (), min_views, by=key, ascending=True
        )
        earliest_df = first_views_df.groupBy(*key).agg(
            expr("collect_list(first_event) AS earliest")
        )
        delta_df = materialize(counts_df.join(earliest_df, key))
        old_df = materialize(state_table.matching(delta_df, key))
        earliest_expr = f"slice(sort_array(flatten(collect_list(earliest))), 1, {min_views}) AS earliest"
        new_df = (
            delta_df.union(old_df)
            .groupBy(*key)
            .agg(*sum_columns("long_views"), expr(earliest_expr))
        )
        loyal_viewers.patch(select_loyal(old_df), select_loyal(new_df), batch_id)
        state_table.patch(old_df, new_df, batch_id)

    deliveries.drain(long_views(deliveries.views(), loyalty), process_batch)
    return loyal_viewers.read()


def stream_hibernation_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    away_days: int = 7,
    today: date | None = None,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Raise an alert after ``away_days`` days of inactivity, and close it when the viewer returns.

    The state store holds each viewer's active days, bounded by the length of the span. A viewer's
    alerts are stored as one record, so a late view retracts any that it invalidates. The record
    includes the pending alert for their last active day, which becomes due without any further
    input. Return the alerts due by ``today``, which defaults to the span's last day.
    """
    alerts = ALERTS.at(spark, out_dir)
    gaps_expr = f"""transform(days, (day, index) -> struct(
        day AS last_active_day, day + {away_days} AS alert_day, get(days, index + 1) AS returned_on
    ))"""
    alerts_expr = (
        f"filter({gaps_expr}, gap -> (gap.returned_on > gap.alert_day) IS NOT FALSE)"
    )

    deliveries = DeliveryStream(Inputs(spark, data_dir, span), alerts, ["user_id"])
    alerts_df = (
        deliveries.views()
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(expr("sort_array(collect_set(day)) AS days"))
        .selectExpr("user_id", f"{alerts_expr} AS alerts")
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(updates_df)
        alerts.patch(alerts.matching(new_df, ALERTS.key), new_df, batch_id)

    deliveries.drain(alerts_df, process_batch)
    due_period = Period(end=Period.day(today or span.last_day).end)
    return (
        alerts.read()
        .selectExpr("user_id", "inline(alerts)")
        .filter(due_period.contains("alert_day"))
    )


def stream_live_to_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    within_days: int = CATCH_UP_DAYS,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Match live views with the same viewer's earliest on-demand catch-up of that title.

    Either side may arrive first, so both are kept in a state table. Each micro-batch recomputes
    only its own viewers and titles, for live views on its days and the preceding ``within_days``.
    """
    matches = CATCH_UPS.at(spark, out_dir)
    join_keys = ["user_id", "title"]
    deliveries = DeliveryStream(
        Inputs(spark, data_dir, span), matches, [*join_keys, "action_type"]
    )
    state_table = deliveries.ledger(dated_by="first_event")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(batch_df.distinct())
        days = DaySet.of(deduped_df, "first_event")
        affected_days = days.widened(before=within_days)
        state_table.append(deduped_df, batch_id)
        candidates_df = state_table.matching(
            deduped_df, join_keys, affected_days.widened(after=within_days)
        )
        new_df = catch_ups(candidates_df, within_days).filter(
            affected_days.contains("live_at")
        )
        old_df = (
            matches.matching(deduped_df, join_keys, affected_days)
            if matches.exists()
            else new_df.limit(0)
        )
        matches.patch(old_df, new_df, batch_id)

    views_df = in_segment(
        deliveries.views().dropna(), "action_type", [LIVE, *ON_DEMAND]
    )
    starts_df = views_df.selectExpr(
        *join_keys, "first_event", f"action_type = '{LIVE}' AS is_live"
    )
    deliveries.drain(starts_df, process_batch)
    return matches.read()
