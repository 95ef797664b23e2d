"""General viewing summaries, grouped by the period or dimension columns in ``by``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from viewtally.operators.clock import views_by_hour, views_by_weekday
from viewtally.operators.habits import users_by_completions, users_by_viewtime
from viewtally.operators.kpis import audience_kpis, subtotals
from viewtally.operators.rankings import views_by_action
from viewtally.periods import Period
from viewtally.settings import REPORTING_SPAN
from viewtally.sources.inputs import Inputs
from viewtally.sources.schemas import TAGS, require_known

_WEEK = ("week_end",)


def audience_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = _WEEK,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return viewer counts with total and per-viewer views, viewing time and completions."""
    return audience_kpis(Inputs(spark, data_dir, span).views(), by).select(
        *by,
        "started_views",
        "viewers",
        "total_minutes",
        "minutes_per_user",
        "views_per_user",
        "completed_views",
        "views_with_runtime",
        "completions_per_user",
        "completion_ratio",
    )


def kpi_cube(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: Sequence[str] = ("action_type", "device", "category"),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return a cube of audience KPIs over the given dimensions, including all subtotals."""
    require_known("tags", dimensions, TAGS)
    inputs = Inputs(spark, data_dir, span)
    return subtotals(inputs.views(), dimensions, inputs.tasks()).select(
        "level",
        *dimensions,
        "started_views",
        "viewers",
        "total_seconds",
        "completion_ratio",
    )


def delivery_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = _WEEK,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return the count and share of views per delivery mode, ranked in descending order."""
    ranked_df = views_by_action(Inputs(spark, data_dir, span).views(), by)
    return ranked_df.select(*by, "rank", "action_type", "views", "share")


def hour_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = _WEEK,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return the count and share of views started in each hour of the day."""
    return views_by_hour(Inputs(spark, data_dir, span).views(), by)


def weekday_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = _WEEK,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return the count and share of views started on each day of the week."""
    return views_by_weekday(Inputs(spark, data_dir, span).views(), by)


def completion_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = _WEEK,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Bucket viewers by number of completed views."""
    return users_by_completions(Inputs(spark, data_dir, span).views(), by)


def viewing_time_bands(
    spark: SparkSession, data_dir: str, *, span: Period = REPORTING_SPAN
) -> DataFrame:
    """Bucket each week's viewers by average daily viewing time, counting only days in the span."""
    first_day = f"greatest(week_end - 6, DATE '{span.start}')"
    days_in_span = expr(
        f"datediff(least(week_end + 1, DATE '{span.end}'), {first_day})"
    )
    return users_by_viewtime(
        Inputs(spark, data_dir, span).views(), days_in_span, by=_WEEK
    )
