"""On-demand viewing reports, one per delivery mode."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from viewtally.functions.measures import whole_minutes
from viewtally.operators.catalog import top_assets
from viewtally.operators.churn import hibernation
from viewtally.operators.clock import as_shares, time_profile
from viewtally.operators.filters import in_segment
from viewtally.operators.grids import fill_grid, value_grid
from viewtally.operators.kpis import (
    audience_kpis,
    sum_additive_counts,
    sum_by_grouping_sets,
)
from viewtally.operators.rankings import rank_tags
from viewtally.operators.records import to_long_form, collect_ranked_list, union_all
from viewtally.operators.subscribers import conform_subscribers, tier_mix
from viewtally.periods import Period
from viewtally.plans.sections import TIME_SECTIONS, store_sections
from viewtally.settings import CHANNEL_PROFILE, ON_DEMAND, REPORTING_SPAN, TIERS
from viewtally.sources.inputs import Inputs
from viewtally.sources.tables import TableSpec
from viewtally.workspace import cached, materialize, output_folder, run_concurrently

_MODE = ("action_type",)

# Maps each section of a delivery mode's report to its source column.
_SECTIONS = {
    "started-views": "started_views",
    "total-active-user": "viewers",
    "total-viewing-time": "minutes",
    "weekly-active-user": "weekly_viewers",
    "viewing-time": "minutes_per_user",
    "user-hibernation": "hibernation",
    **TIME_SECTIONS,
    "top-provider": "top_providers",
    "top-programs": "top_assets",
    "package-viewers": "tiers_of_viewers",
    "package-others": "tiers_of_others",
}


def mode_table(action_type: str) -> TableSpec:
    """Return the table spec for a delivery mode's report."""
    return TableSpec(
        f"channel/on_demand/{quote(action_type, safe='')}", key=["section"]
    )


def vod_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    action_types: Sequence[str] = ON_DEMAND,
    anchor: date = CHANNEL_PROFILE.anchor,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Store totals, weekly audience, churn, rankings, time profile and tier mix per delivery mode.

    All modes are computed together, then each is written to its own table, one record per section.
    """
    out_dir = output_folder(spark, out_dir)
    sections_df = _build_mode_sections(
        Inputs(spark, data_dir, span), action_types, anchor
    )

    def store_mode_report(mode: str) -> DataFrame:
        mode_df = sections_df.filter(col("action_type") == mode).drop("action_type")
        stored_df = store_sections(
            mode_table(mode).at(spark, out_dir), mode_df, list(_SECTIONS)
        )
        return stored_df.select(lit(mode).alias("action_type"), "*")

    modes = dict.fromkeys(action_types)
    return union_all(
        run_concurrently(spark, [partial(store_mode_report, mode) for mode in modes])
    )


def _build_mode_sections(
    inputs: Inputs, action_types: Sequence[str], anchor: date
) -> DataFrame:
    """Build all modes' long-form sections in two passes: one by viewer, one by asset and time."""
    modes = value_grid(inputs.spark, *_MODE, action_types)
    views = in_segment(inputs.views(), *_MODE, action_types)
    recent_day = when(Period.week(anchor).widened(before=7).contains("day"), col("day"))
    user_counts = sum_additive_counts(
        views.withColumn("day", recent_day), [*_MODE, "day", "user_id"]
    )
    counts = sum_by_grouping_sets(
        views, _MODE, ["inventory_id", "channel_name"], ["day", "hour"]
    )
    counts = materialize(counts)
    with cached(user_counts):
        records = fill_grid(
            modes,
            _MODE,
            *_audience_metrics(user_counts, anchor),
            _tier_lists(
                user_counts, modes, conform_subscribers(inputs.table("subscribers"))
            ),
            *_top_lists(counts.filter("is_first"), inputs.table("asset_metadata")),
            time_profile(counts.filter("NOT is_first"), _MODE),
        )
        detail_columns = ["label", "provider", "title"]
        return materialize(
            to_long_form(as_shares(records), _MODE, _SECTIONS, detail_columns)
        )


def _audience_metrics(views: DataFrame, anchor: date) -> list[DataFrame]:
    week = Period.week(anchor)
    minutes = whole_minutes("total_seconds").alias("minutes")
    weekly_kpis = audience_kpis(views.filter(week.contains("day")), _MODE)
    return [
        audience_kpis(views, _MODE).select(*_MODE, "started_views", "viewers", minutes),
        weekly_kpis.selectExpr(*_MODE, "viewers AS weekly_viewers", "minutes_per_user"),
        hibernation(views, week, Period.previous_week(anchor), _MODE),
    ]


def _tier_lists(
    views: DataFrame, modes: DataFrame, subscribers: DataFrame
) -> DataFrame:
    # Add a null-user row per mode so that modes with no views still report their non-viewers.
    tier_shares = tier_mix(union_all([views, modes]), subscribers, _MODE)
    position = array_position(lit(list(TIERS)), col("tier"))

    def collect_shares(column: str) -> Column:
        entry = struct(position, expr("tier AS label"), expr(f"{column} AS value"))
        return sort_array(collect_list(entry))

    return tier_shares.groupBy(*_MODE).agg(
        collect_shares("audience_share").alias("tiers_of_viewers"),
        collect_shares("others_share").alias("tiers_of_others"),
    )


def _top_lists(views: DataFrame, assets: DataFrame) -> list[DataFrame]:
    providers = rank_tags(views, ["channel_name"], ["views"], by=_MODE, share_of="all")
    asset_fields = {"label": "inventory_id", "provider": "provider", "title": "title"}
    return [
        collect_ranked_list(
            providers, _MODE, "top_providers", label="tag_value", value="share"
        ),
        collect_ranked_list(
            top_assets(views, assets, by=_MODE),
            _MODE,
            "top_assets",
            **asset_fields,
            value="views",
        ),
    ]
