"""Approximate metrics that accept a small, known error in exchange for fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from viewtally.functions.dates import month_label
from viewtally.operators.similarity import find_similar_audiences
from viewtally.operators.sketches import (
    build_audience_sketches,
    duration_percentiles,
    estimate_churn,
    heavy_hitters,
    estimate_reach,
    estimate_running_reach,
)
from viewtally.operators.tags import unpivot_tags
from viewtally.periods import Period
from viewtally.settings import REPORTING_SPAN
from viewtally.sources.inputs import Inputs
from viewtally.sources.tables import TableSpec

DAY_SKETCHES = TableSpec("sketches/by_day", key=["day"], dated_by="day")
TAG_SKETCHES = TableSpec(
    "sketches/by_tag", key=["tag", "tag_value", "day"], dated_by="day"
)


def approx_active_viewers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    summarise: Period = Period(),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Estimate daily, trailing-week and cumulative reach from one stored sketch per day.

    Only views in the ``summarise`` period are read; stored sketches are reused for other days.
    """
    sketches = build_audience_sketches(
        Inputs(spark, data_dir, span).views(summarise), ["day"]
    )
    return estimate_running_reach(
        DAY_SKETCHES.at(spark, out_dir).upsert(sketches).read(span), span
    )


def approx_tag_reach(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tags: Sequence[str] = ("title", "category", "channel_id", "device"),
    summarise: Period = Period(),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Estimate monthly and overall distinct viewers per tag value from stored daily sketches.

    Only views in the ``summarise`` period are read; stored sketches are reused for other days.
    """
    views = Inputs(spark, data_dir, span).views(summarise)
    unpivoted = unpivot_tags(views, tags, keep=["day", "user_id", "started_views"])
    sketches = build_audience_sketches(unpivoted, TAG_SKETCHES.key, precision=13)
    stored_sketches = TAG_SKETCHES.at(spark, out_dir).upsert(sketches).read(span)
    period_sketches = stored_sketches.filter(col("tag").isin(*tags)).withColumn(
        "period", explode(array(month_label("day"), lit("all")))
    )
    return estimate_reach(period_sketches, ["tag", "tag_value", "period"])


def approx_channel_hibernation(
    spark: SparkSession, data_dir: str, *, span: Period = REPORTING_SPAN
) -> DataFrame:
    """Estimate weekly churn per channel without materializing viewer lists."""
    inputs = Inputs(spark, data_dir, span)
    return estimate_churn(inputs.weekly_views(inputs.weeks), "channel_id", inputs.weeks)


def approx_viewtime_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (50, 90, 99),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Estimate view duration percentiles per genre."""
    views = Inputs(spark, data_dir, span).views().withColumnRenamed("category", "genre")
    return duration_percentiles(views.filter("genre IS NOT NULL"), ["genre"], percents)


def approx_heavy_assets(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.002,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Find the assets with at least ``share`` of all views, without counting every asset."""
    return heavy_hitters(Inputs(spark, data_dir, span).views(), "inventory_id", share)


def approx_similar_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.3,
    min_viewers: int = 10,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Find pairs of titles with similar audiences across the whole catalogue."""
    return find_similar_audiences(
        Inputs(spark, data_dir, span).views(), threshold, min_viewers
    )
