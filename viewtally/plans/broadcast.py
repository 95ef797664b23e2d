"""Broadcast channel analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtally.operators.airtime import peak_concurrency, rate_broadcasts
from viewtally.operators.filters import in_segment
from viewtally.operators.habits import SHORT_VIEW_SECONDS, aggregate_short_views
from viewtally.periods import Period
from viewtally.settings import LIVE, REPORTING_SPAN
from viewtally.sources.inputs import Inputs


def channel_peak_concurrency(
    spark: SparkSession, data_dir: str, *, span: Period = REPORTING_SPAN
) -> DataFrame:
    """Return each channel's daily peak concurrent viewers and when the peak was first reached."""
    return peak_concurrency(Inputs(spark, data_dir, span).views(), span)


def broadcast_ratings(
    spark: SparkSession, data_dir: str, *, span: Period = REPORTING_SPAN
) -> DataFrame:
    """Return the viewer count and average audience of each broadcast in the programme guide."""
    inputs = Inputs(spark, data_dir, span)
    live_views = in_segment(inputs.views(), "action_type", [LIVE])
    return rate_broadcasts(live_views, inputs.table("guide_entries"), span)


def short_view_share(
    spark: SparkSession,
    data_dir: str,
    *,
    seconds: int = SHORT_VIEW_SECONDS,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Count the views that end within ``seconds``, by channel and hour of day."""
    views = Inputs(spark, data_dir, span).views().filter("channel_id IS NOT NULL")
    return aggregate_short_views(views, ["channel_id", "hour"], seconds)
