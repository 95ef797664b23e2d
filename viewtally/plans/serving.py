"""Queries served from stored tables without rescanning the raw views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewtally.functions.dates import month_label
from viewtally.functions.text import dated_id
from viewtally.operators.filters import (
    between,
    matching,
    filter_not_null,
    filter_by_values,
)
from viewtally.operators.kpis import (
    audience_kpis,
    lifetime_totals,
    roll_up_days,
    view_totals,
)
from viewtally.operators.records import union_all
from viewtally.periods import Period
from viewtally.plans.daily import daily_tag_kpis, tag_table
from viewtally.plans.weekly import TITLE_WEEKS, weekly_title_kpis
from viewtally.settings import REPORTING_SPAN, TITLE_PROFILE
from viewtally.sources.archive import ViewArchive
from viewtally.sources.inputs import Inputs, as_views
from viewtally.sources.tables import StoredTable, TableSpec
from viewtally.workspace import output_folder

ASSET_DAYS = TableSpec("asset_by_day", key=["day", "id"], dated_by="day")


@dataclass(frozen=True)
class Lookup:
    """A query against a stored table. Rows must match all of the given filters.

    ``values`` holds equality filters, such as on a key or asset ID; ``fields`` must be non-null.
    ``days`` is a date range on ``time_column`` and may be open at either end. By default it applies
    to the table's ``dated_by`` column, and only the matching partitions are read.
    """

    values: Mapping[str, object] = field(default_factory=dict)
    fields: Sequence[str] = ()
    days: Period | None = None
    time_column: str | None = None
    predicate: Column | str = "true"

    def rows(self, table: StoredTable) -> DataFrame:
        if self.days and self.time_column:
            df = between(table.read(), self.time_column, self.days.start, self.days.end)
        else:
            df = table.read(self.days)
        return matching(
            filter_not_null(filter_by_values(df, self.values), self.fields),
            self.predicate,
        )

    def count(self, table: StoredTable) -> DataFrame:
        """Return a single-row DataFrame with the matching row count in ``matches``."""
        return self.rows(table).selectExpr("count(*) AS matches")


ASSET_LOOKUPS = {
    "by_key": Lookup({"id": "2017-08-30_100000000"}),
    "by_asset": Lookup({"inventory_id": "100000001"}),
    "by_time": Lookup(days=Period.week(TITLE_PROFILE.anchor)),
    "by_filter": Lookup(predicate="started_views > 5"),
}


def run_lookups(table: StoredTable, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Union the results of all lookups, adding the lookup name and match count to each row."""
    return union_all(
        lookup.rows(table).select(
            lit(name).alias("lookup"),
            "*",
            lookup.count(table).scalar().alias("matches"),
        )
        for name, lookup in lookups.items()
    )


def stored_report_lookups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lookups: Mapping[str, Lookup] = ASSET_LOOKUPS,
    refresh: bool = True,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Store daily views per asset and query them by key, asset, time range and predicate."""
    table = ASSET_DAYS.at(spark, out_dir)
    if refresh:
        views = Inputs(spark, data_dir, span).views().filter("inventory_id IS NOT NULL")
        report = view_totals(views, ["day", "inventory_id"]).select(
            dated_id("day", "inventory_id").alias("id"),
            "day",
            "inventory_id",
            "started_views",
        )
        table.replace(span, report)
    return run_lookups(table, lookups)


def stored_tag_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tag: str = "device",
    refresh: bool = True,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Roll up a tag's stored daily table into monthly metrics per tag value."""
    out_dir = output_folder(spark, out_dir)
    if refresh:
        daily_tag_kpis(spark, data_dir, out_dir, tags=[tag], span=span)
    daily_kpis = (
        tag_table(tag)
        .at(spark, out_dir)
        .read(span)
        .withColumn("month", month_label("day"))
    )
    return roll_up_days(daily_kpis, ["month", "tag_value"]).select(
        "month",
        col("tag_value").alias(tag),
        "started_views",
        "total_seconds",
        "completion_ratio",
        "hour_of_day",
        "viewer_days",
        "peak_daily_users",
    )


def title_lifetime_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    refresh: bool = True,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Aggregate the stored weekly rows into lifetime views and minutes per tracked title."""
    out_dir = output_folder(spark, out_dir)
    if refresh:
        weekly_title_kpis(spark, data_dir, out_dir, span=span)
    weekly_kpis = TITLE_WEEKS.at(spark, out_dir).read()
    return lifetime_totals(
        weekly_kpis, ["title", "title_id"], TITLE_PROFILE.week_ends_on
    )


def archived_period_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    anchor: date = TITLE_PROFILE.anchor,
    refresh: bool = True,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Summarize validated views for the anchor day, week, previous week, month and full span.

    Each period reads only the monthly archive partitions it needs.
    """
    archive = ViewArchive(spark, out_dir, span)
    if refresh:
        archive.load(Inputs(spark, data_dir).checked("interactions"))
    periods = {
        "day": Period.day(anchor),
        "week": Period.week(anchor),
        "previous week": Period.previous_week(anchor),
        "month": Period.month(anchor),
        "all": span,
    }
    metrics = ["started_views", "viewers", "minutes_per_user", "completion_ratio"]
    return union_all(
        audience_kpis(as_views(archive.read(period))).selectExpr(
            f"'{name}' AS period", *metrics
        )
        for name, period in periods.items()
    )
