"""Genre analytics comparing viewing demand with content supply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from viewtally.functions.measures import ratio
from viewtally.functions.text import genre_names
from viewtally.operators.catalog import supply_and_demand, utilisation
from viewtally.operators.kpis import audience_kpis, sum_additive_counts
from viewtally.periods import Period
from viewtally.settings import REPORTING_SPAN
from viewtally.sources.inputs import Inputs


def genre_supply_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 20,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Compare view share with programme guide share for each week's most viewed genres."""
    inputs = Inputs(spark, data_dir, span)
    return supply_and_demand(
        inputs.views(), inputs.table("guide_entries"), limit, ["week_end"]
    )


def multi_genre_kpis(
    spark: SparkSession, data_dir: str, *, span: Period = REPORTING_SPAN
) -> DataFrame:
    """Compute KPIs per genre, attributing each view in full to every genre in its category.

    The share denominator counts each view once, so shares may sum to more than 1. Genre lists are
    exploded only after the views have been aggregated by category and viewer.
    """
    views = Inputs(spark, data_dir, span).views()
    exploded = sum_additive_counts(views, ["category", "user_id"]).withColumn(
        "genre", explode(genre_names())
    )
    return (
        audience_kpis(exploded, ["genre"])
        .selectExpr("genre", "started_views AS views", "viewers", "total_seconds")
        .withColumn("view_share", ratio("views", views.selectExpr("count(*)").scalar()))
    )


def catalog_utilisation(
    spark: SparkSession,
    data_dir: str,
    *,
    percent: int = 80,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Count viewed assets per catalogue genre, and how many account for ``percent`` of views."""
    inputs = Inputs(spark, data_dir, span)
    return utilisation(inputs.views(), inputs.table("asset_metadata"), percent)
