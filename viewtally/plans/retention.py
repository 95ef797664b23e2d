"""Audience retention, churn and reactivation analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewtally.operators.churn import lifecycle_counts, retention, segment_churn
from viewtally.operators.reach import active_days, stickiness, weekly_churn
from viewtally.operators.subscribers import conform_subscribers
from viewtally.periods import Period
from viewtally.settings import REPORTING_SPAN
from viewtally.sources.inputs import Inputs


def daily_hibernation(
    spark: SparkSession, data_dir: str, *, span: Period = REPORTING_SPAN
) -> DataFrame:
    """Return trailing-week viewers and the week-over-week churn rate for each day."""
    return weekly_churn(active_days(Inputs(spark, data_dir, span).views()), span)


def hibernation_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: Sequence[str] = ("action_type", "category", "channel_id", "device"),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return weekly churn per segment, separating viewers who switched from those who left."""
    inputs = Inputs(spark, data_dir, span)
    return segment_churn(inputs.weekly_views(inputs.weeks), dimensions, inputs.weeks)


def viewer_lifecycle(
    spark: SparkSession, data_dir: str, *, span: Period = REPORTING_SPAN
) -> DataFrame:
    """Count first-time, retained, reactivated and lapsed viewers per week."""
    inputs = Inputs(spark, data_dir, span)
    return lifecycle_counts(inputs.weekly_views(inputs.weeks), inputs.weeks)


def cohort_retention(
    spark: SparkSession, data_dir: str, *, span: Period = REPORTING_SPAN
) -> DataFrame:
    """Count each weekly signup cohort's active viewers in its signup week and every later week."""
    inputs = Inputs(spark, data_dir, span)
    subscribers = conform_subscribers(inputs.table("subscribers"))
    return retention(inputs.weekly_views(inputs.weeks), subscribers, inputs.weeks)


def audience_stickiness(
    spark: SparkSession, data_dir: str, *, span: Period = REPORTING_SPAN
) -> DataFrame:
    """Return daily stickiness: the share of the previous 30 days' viewers active on each day."""
    return stickiness(Inputs(spark, data_dir, span).views(), span)
