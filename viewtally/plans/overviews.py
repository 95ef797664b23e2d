"""Overviews of tracked titles and channels, combining lifetime totals with anchor-week metrics.

Lifetime totals are aggregated from the stored weekly rows, so only one week of views is read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewtally.operators.clock import as_shares, time_profile
from viewtally.operators.grids import fill_grid
from viewtally.operators.kpis import audience_kpis, lifetime_totals
from viewtally.operators.rankings import rank_tags
from viewtally.operators.records import to_long_form, collect_ranked_list
from viewtally.periods import Period
from viewtally.plans.sections import cached_week
from viewtally.plans.weekly import (
    CHANNEL_WEEKS,
    TITLE_WEEKS,
    weekly_channel_kpis,
    weekly_title_kpis,
)
from viewtally.settings import CHANNEL_PROFILE, REPORTING_SPAN, TITLE_PROFILE, Profile
from viewtally.sources.inputs import Inputs
from viewtally.sources.tables import StoredTable, TableSpec
from viewtally.workspace import output_folder

TITLE_OVERVIEW = TableSpec("title/content_overview", key=["title"])
CHANNEL_OVERVIEW = TableSpec("channel/channel_overview", key=["channel_id"])

# Maps each section of the title overview to its source column.
_TITLE_SECTIONS = {
    "total-started-views": "lifetime_views",
    "total-viewing-time": "lifetime_minutes",
    "weekly-active-user": "weekly_active_users",
    "viewing-time": "minutes_per_user",
    "content-completion": "completion_ratio",
    "hour-of-day": "hour_of_day",
    "day-of-week": "day_of_week",
    "device-type": "top_devices",
}


def title_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    anchor: date = TITLE_PROFILE.anchor,
    refresh: bool = True,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Store lifetime totals and anchor-week audience, time and device metrics per tracked title.

    If ``refresh`` is false, the existing weekly rows in ``out_dir`` are reused.
    """
    inputs = Inputs(spark, data_dir, span)
    out_dir = output_folder(spark, out_dir)
    if refresh:
        weekly_title_kpis(spark, data_dir, out_dir, span=span)
    with cached_week(inputs, anchor, ["title", "device"]) as week_views:
        store_title_overview(inputs, out_dir, week_views)
    return to_long_form(
        read_title_overview(inputs, out_dir), ["title", "title_id"], _TITLE_SECTIONS
    )


def channel_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    anchor: date = CHANNEL_PROFILE.anchor,
    refresh: bool = True,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Store lifetime totals and anchor-week audience and time metrics per tracked channel.

    If ``refresh`` is false, the existing weekly rows in ``out_dir`` are reused.
    """
    inputs = Inputs(spark, data_dir, span)
    out_dir = output_folder(spark, out_dir)
    if refresh:
        weekly_channel_kpis(spark, data_dir, out_dir, span=span)
    with cached_week(inputs, anchor, ["channel_id"]) as week_views:
        store_channel_overview(inputs, out_dir, week_views)
    return CHANNEL_OVERVIEW.at(spark, out_dir).read()


def store_title_overview(inputs: Inputs, out_dir: str, week_views: DataFrame) -> None:
    """Upsert tracked title records built from the stored weekly rows and one week of views."""
    titles = inputs.table("tracked_titles")
    key = TITLE_OVERVIEW.key
    devices = rank_tags(week_views, ["device"], ["views"], by=key)
    records = fill_grid(
        _with_lifetime_totals(
            titles, TITLE_WEEKS.at(inputs.spark, out_dir), TITLE_PROFILE, inputs.span
        ),
        key,
        _weekly_metrics(week_views, key),
        time_profile(week_views, key),
        collect_ranked_list(
            devices, key, "top_devices", label="tag_value", value="value"
        ),
    )
    TITLE_OVERVIEW.at(inputs.spark, out_dir).upsert(as_shares(records))


def store_channel_overview(inputs: Inputs, out_dir: str, week_views: DataFrame) -> None:
    """Overwrite the channel overview using the stored weekly rows and one week of views."""
    weekly_table = CHANNEL_WEEKS.at(inputs.spark, out_dir)
    key = CHANNEL_OVERVIEW.key
    records = fill_grid(
        _with_lifetime_totals(
            inputs.tracked_channels(), weekly_table, CHANNEL_PROFILE, inputs.span
        ),
        key,
        _weekly_metrics(week_views, key),
        time_profile(week_views, key),
    )
    CHANNEL_OVERVIEW.at(inputs.spark, out_dir).overwrite(records)


def read_title_overview(inputs: Inputs, out_dir: str) -> DataFrame:
    """Read the stored overview, filtered to currently tracked titles."""
    overview = TITLE_OVERVIEW.at(inputs.spark, out_dir).read()
    return overview.join(inputs.table("tracked_titles"), "title", "left_semi")


def read_channel_overview(inputs: Inputs, out_dir: str) -> DataFrame:
    """Read the stored overview, filtered to currently tracked channels."""
    overview = CHANNEL_OVERVIEW.at(inputs.spark, out_dir).read()
    return overview.join(inputs.table("tracked_channels"), "channel_id", "left_semi")


def _with_lifetime_totals(
    tracked_df: DataFrame, weekly_table: StoredTable, profile: Profile, span: Period
) -> DataFrame:
    """Add totals over the weeks ending in the span. If there are none, the table need not exist."""
    if not profile.has_weeks(span):
        return tracked_df.selectExpr(
            "*", "0L AS lifetime_views", "0L AS lifetime_minutes"
        )
    key = [column for column in weekly_table.spec.key if column != "week_end"]
    return fill_grid(
        tracked_df,
        key,
        lifetime_totals(weekly_table.read(span), key, profile.week_ends_on),
    )


def _weekly_metrics(week_views: DataFrame, key: Sequence[str]) -> DataFrame:
    return audience_kpis(week_views, key).selectExpr(
        *key, "viewers AS weekly_active_users", "minutes_per_user", "completion_ratio"
    )
