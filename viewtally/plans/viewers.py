"""Lists and profiles of individual viewers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from viewtally.operators.churn import viewer_activity_flags
from viewtally.operators.devices import device_concurrency
from viewtally.operators.habits import most_viewed_tag_values, aggregate_viewer_activity
from viewtally.operators.subscribers import conform_subscribers
from viewtally.periods import Period
from viewtally.settings import REPORTING_SPAN, TITLE_PROFILE
from viewtally.sources.inputs import Inputs
from viewtally.sources.tables import TableSpec

VIEWER_PROFILES = TableSpec("viewer_profiles", key=["user_id"])


def active_viewer_list(
    spark: SparkSession, data_dir: str, *, span: Period = REPORTING_SPAN
) -> DataFrame:
    """Return each week's active viewers with their view counts and active days."""
    activity = aggregate_viewer_activity(
        Inputs(spark, data_dir, span).views(), ["week_end"]
    )
    return activity.select("week_end", "user_id", "started_views", "active_days")


def viewer_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Write a viewing and subscription profile for every viewer or subscriber."""
    inputs = Inputs(spark, data_dir, span)
    views = inputs.views()
    users = conform_subscribers(inputs.table("subscribers"))
    metric_cols = ["started_views", "active_days", "total_seconds", "completion_ratio"]
    top_tag_cols = {"top_genre": "category", "top_device": "device"}
    profiles = (
        aggregate_viewer_activity(views)
        .join(most_viewed_tag_values(views, top_tag_cols), "user_id", "left")
        .join(
            users.selectExpr("user_id", "tier", "true AS is_subscriber"),
            "user_id",
            "full",
        )
        .fillna({"is_subscriber": False, **dict.fromkeys(metric_cols, 0)})
        .select(
            "user_id",
            "is_subscriber",
            "tier",
            *metric_cols,
            *top_tag_cols,
            "last_view_at",
        )
    )
    return VIEWER_PROFILES.at(spark, out_dir).overwrite(profiles).read()


def hibernated_viewers(
    spark: SparkSession,
    data_dir: str,
    *,
    anchor: date = TITLE_PROFILE.anchor,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return viewers who became inactive in the anchor week, with history and tier for win-back."""
    inputs = Inputs(spark, data_dir, span)
    week = Period.week(anchor)
    activity = viewer_activity_flags(
        inputs.views(week.widened(before=7)), week, Period.previous_week(anchor)
    )
    history = (
        inputs.views(Period(end=week.start))
        .groupBy("user_id", "title")
        .agg(expr("count(*) AS views"), expr("max(first_event) AS latest"))
        .groupBy("user_id")
        .agg(
            expr("max(latest) AS last_view_at"),
            expr("sum(views) AS started_views"),
            expr(
                "min_by(title, (-views, title)) FILTER (WHERE title IS NOT NULL) AS top_title"
            ),
        )
    )
    tiers = conform_subscribers(inputs.table("subscribers")).select("user_id", "tier")
    inactive_viewers = activity.filter("NOT in_current").select("user_id")
    return inactive_viewers.join(history, "user_id").join(tiers, "user_id", "left")


def shared_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_devices: int = 2,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return accounts that play on several devices concurrently, such as venues and shared logins.

    Audience metrics count each of these accounts as one viewer.
    """
    inputs = Inputs(spark, data_dir, span)
    accounts = device_concurrency(inputs.views(), span, inputs.tasks())
    return accounts.filter(f"peak_devices >= {min_devices}")
