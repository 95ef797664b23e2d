"""Hourly title rankings, updated incrementally as views arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from viewtally.operators.rankings import count_views, top_k
from viewtally.periods import DaySet, Period
from viewtally.settings import REPORTING_SPAN
from viewtally.sources.inputs import Inputs
from viewtally.sources.tables import TableSpec
from viewtally.streaming.deliveries import DeliveryStream
from viewtally.workspace import cached

HOURLY_CHARTS = TableSpec(
    "live/hourly_charts", key=["hour_start", "rank"], dated_by="hour_start"
)


def stream_hourly_top_titles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    limit: int = 10,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Incrementally update each hour's top titles by started views.

    The state store holds one count per hour and title. Counts only increase, so the only
    candidates for a new ranking are previously ranked titles and those whose count just changed.
    """
    charts = HOURLY_CHARTS.at(spark, out_dir)

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        with cached(updates_df) as candidates_df:
            days = DaySet.of(updates_df, "hour_start")
            if charts.exists():
                candidates_df = updates_df.unionByName(charts.read(days).drop("rank"))
            counts_df = candidates_df.groupBy("hour_start", "title").agg(
                expr("max(views) AS views")
            )
            ranked_df = top_k(counts_df, "views", ["title"], limit, by=["hour_start"])
            charts.replace(
                days, ranked_df.select("hour_start", "rank", "title", "views")
            )

    deliveries = DeliveryStream(Inputs(spark, data_dir, span), charts, ["title"])
    hour_start = expr("CAST(day AS TIMESTAMP_NTZ) + hour * INTERVAL 1 HOUR")
    views_df = (
        deliveries.views("hour", "started_views")
        .dropna()
        .withColumn("hour_start", hour_start)
    )
    deliveries.drain(count_views(views_df, "hour_start", "title"), process_batch)
    return charts.read()
