"""Weekly top-N rankings over the full reporting span."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewtally.operators.catalog import top_assets
from viewtally.operators.filters import in_segment
from viewtally.operators.gathering import repartition_by_viewer
from viewtally.operators.rankings import (
    LATE_NIGHT_HOURS,
    METRICS,
    MIN_COMPLETED_VIEWS,
    weekly_rank_changes,
    late_night_programs,
    rank_tags,
    top_programs_by_minutes,
    top_programs_by_views,
)
from viewtally.periods import Period
from viewtally.settings import ON_DEMAND, REPORTING_SPAN
from viewtally.sources.inputs import Inputs
from viewtally.sources.schemas import require_known

_WEEK = ("week_end",)


def weekly_tag_rankings(
    spark: SparkSession,
    data_dir: str,
    *,
    tags: Sequence[str] = ("channel_name", "category", "title", "device", "city"),
    metrics: Sequence[str] = METRICS,
    limit: int = 20,
    min_finished: int = MIN_COMPLETED_VIEWS,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return each tag's weekly top values by views, minutes, completion and time per viewer."""
    inputs = Inputs(spark, data_dir, span)
    views = inputs.views()
    require_known("tags", tags, views.columns)
    if "user_minutes" in metrics:
        views = repartition_by_viewer(
            views, tags, inputs.tasks(), _WEEK, groups=span.days // 7
        )
    return rank_tags(views, tags, metrics, limit, _WEEK, min_finished, share_of="all")


def title_rank_movers(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 10,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return the weekly top titles, each with its previous rank and number of weeks ranked."""
    return weekly_rank_changes(Inputs(spark, data_dir, span).views(), "title", limit)


def most_started_programs(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 10,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return the weekly top programmes (title and channel pairs) by started views."""
    ranked = top_programs_by_views(Inputs(spark, data_dir, span).views(), limit, _WEEK)
    return ranked.select(*_WEEK, "rank", "title", "channel_name", "channel_id", "views")


def longest_watched_programs(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 10,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return the weekly top programmes by total viewing time."""
    return top_programs_by_minutes(Inputs(spark, data_dir, span).views(), limit, _WEEK)


def late_night_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: Sequence[int] = LATE_NIGHT_HOURS,
    limit: int = 10,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return the weekly top late-night titles by started views, each with its top channel."""
    ranked = late_night_programs(
        Inputs(spark, data_dir, span).views(), limit, _WEEK, hours
    )
    return ranked.select(*_WEEK, "rank", "title", "channel_id", "views")


def on_demand_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 20,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return each week's most viewed on-demand assets by provider, with their catalogue titles."""
    inputs = Inputs(spark, data_dir, span)
    views = in_segment(inputs.views(), "action_type", ON_DEMAND)
    return top_assets(views, inputs.table("asset_metadata"), limit, _WEEK)
