"""Data quality audits of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from viewtally.functions.dates import month_label, start_month
from viewtally.operators.quality import (
    BASELINE_WEEKS,
    ForeignKeyCheck,
    count_non_null,
    find_missing_keys,
    detect_volume_anomalies,
)
from viewtally.periods import Period
from viewtally.settings import ON_DEMAND, REPORTING_SPAN
from viewtally.sources.inputs import Inputs
from viewtally.sources.schemas import VIEW


def field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null raw values per month and field, including rows outside the reporting span."""
    interactions = (
        Inputs(spark, data_dir).table("interactions").withColumn("month", start_month())
    )
    return count_non_null(interactions, VIEW.names, by=["month"]).withColumn(
        "month", month_label()
    )


def lookup_coverage_audit(
    spark: SparkSession, data_dir: str, *, span: Period = REPORTING_SPAN
) -> DataFrame:
    """Find users, on-demand assets, channels and titles in views but missing from the lookups."""
    inputs = Inputs(spark, data_dir, span)
    join_keys = {
        "subscribers": "user_id",
        "asset_metadata": "inventory_id",
        "tracked_channels": "channel_id",
        "tracked_titles": "title",
    }
    checks = {
        table: ForeignKeyCheck(key, inputs.table(table))
        for table, key in join_keys.items()
    }
    # Live views carry broadcast IDs, which are not expected to be in the catalogue.
    on_demand_asset_id = when(col("action_type").isin(*ON_DEMAND), col("inventory_id"))
    return find_missing_keys(
        inputs.views().withColumn("inventory_id", on_demand_asset_id), checks
    )


def daily_view_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    tag: str = "action_type",
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Flag outages and spikes relative to the same weekday in the previous four weeks."""
    evaluation_period = span.widened(before=-7 * BASELINE_WEEKS)
    return detect_volume_anomalies(
        Inputs(spark, data_dir, span).views(), tag, evaluation_period
    )
