"""Daily reports. Each computes a date range in one query plan and upserts those days' rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from viewtally.functions.measures import ADDITIVE_MEASURES
from viewtally.functions.text import slug
from viewtally.operators.clock import hour_counts, time_profile
from viewtally.operators.gathering import VIEWER_SALT_COLUMN, repartition_by_viewer
from viewtally.operators.grids import fill_grid
from viewtally.operators.kpis import sum_additive_counts, sum_by_grouping_sets
from viewtally.operators.rankings import (
    rank_tags,
    top_programs_by_views,
    views_by_action,
)
from viewtally.operators.reach import CHURN_LOOKBACK, daily_audience
from viewtally.operators.records import to_long_form, collect_ranked_list, union_all
from viewtally.operators.subscribers import conform_subscribers, subscriber_growth
from viewtally.operators.tags import unpivot_tags
from viewtally.periods import Period
from viewtally.settings import REPORTING_SPAN
from viewtally.sources.inputs import Inputs
from viewtally.sources.schemas import TAGS, require_known
from viewtally.sources.tables import StoredTable, TableSpec
from viewtally.workspace import cached, materialize, output_folder, run_concurrently

SERVICE = TableSpec("service", key=["day"], dated_by="day")
TITLE_DASHBOARD = TableSpec("title/by_day", key=["day"], dated_by="day")
CHANNEL_DASHBOARD = TableSpec("channel/by_day", key=["day"], dated_by="day")

DAILY_TAGS = ("device", "category", "channel_id", "city", "action_type", "title")

# Maps each section common to all dashboards to its column in the daily record.
_DASHBOARD_SECTIONS = {
    "started-views": "started_views",
    "daily-active-user": "daily_active_users",
    "viewing-time": "minutes_per_user",
    "complete-views": "completions_per_user",
    "content-completion": "completion_ratio",
    "user-hibernation": "hibernation",
    "new-user": "new_users",
    "unique-user": "total_users",
    "views-by-action": "views_by_action",
    "top-programs": "top_programs",
}


def tag_table(tag: str) -> TableSpec:
    """Return the spec of a tag's daily table. Rows are sorted by the lookup keys, day and slug."""
    return TableSpec(f"by_tag/{tag}", key=["day", "slug", "tag_value"], dated_by="day")


def daily_service_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Upsert daily service KPIs, including weekly reach, churn and subscriber growth."""
    inputs = Inputs(spark, data_dir, span)
    days = report_days(span, first_day, last_day)
    hourly_profile = time_profile(inputs.views(days), ["day"]).select(
        "day", "hour_of_day"
    )
    report = fill_grid(_headline_metrics(inputs, days), ["day"], hourly_profile).select(
        "day",
        "started_views",
        "daily_active_users",
        "total_minutes",
        "minutes_per_user",
        "completed_views",
        "views_with_runtime",
        "completions_per_user",
        "hour_of_day",
        "weekly_active_users",
        "hibernation",
        "new_users",
        "total_users",
    )
    return SERVICE.at(spark, out_dir).upsert(report).read(days)


def daily_title_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Upsert daily headline metrics, views by action type, top programmes and top genres.

    Genre shares are relative to the total of the top ten genres.
    """
    inputs = Inputs(spark, data_dir, span)
    days = report_days(span, first_day, last_day)
    table = TITLE_DASHBOARD.at(spark, out_dir)
    return _store_dashboard(
        table, inputs, days, {"top_genres": "category"}, share_of="top"
    )


def daily_channel_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Upsert daily headline metrics, views by action type, and top programmes, genres and channels.

    Genre and channel shares are relative to the day's total views.
    """
    inputs = Inputs(spark, data_dir, span)
    days = report_days(span, first_day, last_day)
    list_tags = {"top_genres": "category", "top_channels": "channel_name"}
    table = CHANNEL_DASHBOARD.at(spark, out_dir)
    return _store_dashboard(table, inputs, days, list_tags, share_of="all")


def daily_tag_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tags: Sequence[str] = DAILY_TAGS,
    first_day: date | None = None,
    last_day: date | None = None,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Upsert daily KPIs for each tag value into one table per tag.

    All tags are computed in one pass. Values with the same slug remain separate rows.
    """
    require_known("tags", tags, TAGS)
    days, out_dir = report_days(span, first_day, last_day), output_folder(
        spark, out_dir
    )
    inputs = Inputs(spark, data_dir, span)
    views = repartition_by_viewer(
        inputs.views(days),
        ["hour", *tags],
        inputs.tasks(days),
        ["day"],
        (days & span).days,
    )
    unpivoted = unpivot_tags(
        views,
        tags,
        keep=["day", "hour", "user_id", VIEWER_SALT_COLUMN, *ADDITIVE_MEASURES],
    )
    group_keys = ["tag", "day", "tag_value"]

    def sum_measure(measure: str) -> Column:
        return expr(f"coalesce(sum(if(is_first, {measure}, 0)), 0) AS {measure}")

    kpis = (
        sum_by_grouping_sets(
            unpivoted, [*group_keys, VIEWER_SALT_COLUMN], ["user_id"], ["hour"]
        )
        .groupBy(*group_keys)
        .agg(
            sum_measure("started_views"),
            expr("count(user_id) AS daily_active_users"),
            *map(
                sum_measure, ["completed_views", "views_with_runtime", "total_seconds"]
            ),
            hour_counts(),
        )
    )
    report = kpis.select(
        *group_keys, slug("tag_value").alias("slug"), *kpis.drop(*group_keys).columns
    )
    if len(tags) > 1:
        report = materialize(report, split_by="tag")

    def upsert_tag(tag: str) -> DataFrame:
        return (
            tag_table(tag)
            .at(spark, out_dir)
            .upsert(report.filter(f"tag = '{tag}'"))
            .read(days)
        )

    return union_all(
        run_concurrently(
            spark, [partial(upsert_tag, tag) for tag in dict.fromkeys(tags)]
        )
    )


def report_days(span: Period, first_day: date | None, last_day: date | None) -> Period:
    """Return the date range to report, by default the span plus its exclusive end date."""
    return Period.through(first_day or span.start, last_day or span.end)


def shared_daily_metrics(inputs: Inputs, days: Period) -> list[DataFrame]:
    """Return the aggregates over all views that daily reports share, each a few rows per day."""
    return [
        _headline_metrics(inputs, days),
        top_programs_by_views(inputs.views(days), by=["day"]),
    ]


def _headline_metrics(inputs: Inputs, days: Period) -> DataFrame:
    audience = daily_audience(inputs.views(days.widened(before=CHURN_LOOKBACK)), days)
    growth = subscriber_growth(conform_subscribers(inputs.table("subscribers")), days)
    return audience.join(growth, "day")


def _store_dashboard(
    table: StoredTable,
    inputs: Inputs,
    days: Period,
    list_tags: Mapping[str, str],
    share_of: str,
) -> DataFrame:
    """Upsert one record per day. ``list_tags`` maps each extra top-N column to the tag it ranks."""
    views, by = inputs.views(days), ["day"]
    sections = {
        **_DASHBOARD_SECTIONS,
        **{name.replace("_", "-"): name for name in list_tags},
    }
    program_fields = {
        "label": "title",
        "channel_name": "channel_name",
        "channel_id": "channel_id",
    }
    with cached(
        sum_additive_counts(views, [*by, "action_type", *list_tags.values()])
    ) as totals:
        actions = views_by_action(totals, by)
        records = fill_grid(
            _headline_metrics(inputs, days),
            by,
            collect_ranked_list(
                actions, by, "views_by_action", label="action_type", value="share"
            ),
            collect_ranked_list(
                top_programs_by_views(views, by=by),
                by,
                "top_programs",
                **program_fields,
                value="views",
            ),
            _top_lists(totals, list_tags, share_of),
        )
        table.upsert(records.select(*by, *sections.values()))
    return to_long_form(table.read(days), by, sections, details=list(program_fields))


def _top_lists(
    views: DataFrame, list_tags: Mapping[str, str], share_of: str
) -> DataFrame:
    ranked = rank_tags(
        views, list(list_tags.values()), ["views"], by=["day"], share_of=share_of
    )
    nested = collect_ranked_list(
        ranked, ["day", "tag"], "top", label="tag_value", value="share"
    )
    pivot_exprs = [
        f"first(top) FILTER (WHERE tag = '{tag}') AS {name}"
        for name, tag in list_tags.items()
    ]
    return nested.groupBy("day").agg(*map(expr, pivot_exprs))
