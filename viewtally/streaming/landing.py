"""Exactly-once streaming ingestion of views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from viewtally.operators.kpis import audience_kpis
from viewtally.periods import DaySet, Period
from viewtally.settings import REPORTING_SPAN
from viewtally.sources.archive import time_status
from viewtally.sources.inputs import Inputs, as_views
from viewtally.sources.schemas import VIEW
from viewtally.sources.tables import TableSpec
from viewtally.streaming.deliveries import DeliveryStream
from viewtally.workspace import output_folder, run_concurrently

LANDED_VIEWS = TableSpec(
    "landed_views", key=["view_id"], dated_by="first_event", grain="day", compact=False
)
LANDING_QUARANTINE = TableSpec("quarantine/landed_views")


def view_id() -> Column:
    """Return a 128-bit hash of all view columns that distinguishes nulls from non-null values."""
    hash_args = ", ".join(f"{column} IS NULL, {column}" for column in VIEW.names)
    return expr(f"(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)")


def stream_ingest_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Ingest and deduplicate views, partitioned by start day, and return daily totals.

    Duplicates share a start day, so each micro-batch is checked only against the IDs stored for
    its own days. The table is the only state, and duplicates may arrive arbitrarily far apart.
    """
    out_dir = output_folder(spark, out_dir)
    landed = LANDED_VIEWS.at(spark, out_dir)
    quarantine = LANDING_QUARANTINE.at(spark, out_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def insert_valid_rows() -> None:
            valid_df = batch_df.filter("status IS NULL").select(*VIEW.names)
            keyed_df = valid_df.withColumn("view_id", view_id())
            landed.insert_new(keyed_df, DaySet.of(valid_df, "first_event"))

        def quarantine_invalid_rows() -> None:
            quarantine.append(batch_df.filter("status IS NOT NULL"), batch_id)

        run_concurrently(spark, [insert_valid_rows, quarantine_invalid_rows])

    deliveries = DeliveryStream(Inputs(spark, data_dir, span), landed, VIEW.names)
    deliveries.drain(
        deliveries.rows().withColumn("status", time_status(span)), process_batch
    )
    return audience_kpis(as_views(landed.read()), ["day"]).selectExpr(
        "day", "started_views AS views", "viewers", "total_seconds"
    )
