"""Weekly reports on tracked titles and channels. Those with no views get zero-filled rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewtally.functions.dates import explode_week_ends
from viewtally.operators.grids import fill_grid
from viewtally.operators.kpis import audience_kpis, sum_additive_counts
from viewtally.operators.rankings import rank_tags, top_programs_by_views
from viewtally.operators.records import to_long_form, collect_ranked_list
from viewtally.periods import DaySet, Period, Weeks
from viewtally.settings import CHANNEL_PROFILE, REPORTING_SPAN, TITLE_PROFILE
from viewtally.sources.inputs import Inputs
from viewtally.sources.tables import StoredTable, TableSpec
from viewtally.workspace import cached

TITLE_WEEKS = TableSpec(
    "title/content_by_week", key=["week_end", "title"], dated_by="week_end"
)
CHANNEL_WEEKS = TableSpec(
    "channel/channel_by_week", key=["week_end", "channel_id"], dated_by="week_end"
)

# Maps each section of the weekly channel report to its source column.
_CHANNEL_SECTIONS = {
    "started-views": "started_views",
    "weekly-active-user": "weekly_active_users",
    "total-seconds": "total_seconds",
    "viewing-time": "minutes_per_user",
    "complete-views": "completions_per_user",
    "content-completion": "completion_ratio",
    "top-programs": "top_programs",
    "top-genres": "top_genres",
}


def weekly_title_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_week_end: date | None = None,
    last_week_end: date | None = None,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Compute and upsert weekly KPIs for every tracked title."""
    inputs = Inputs(spark, data_dir, span)
    weeks = TITLE_PROFILE.weeks(span, first_week_end, last_week_end)
    tracked = inputs.table("tracked_titles")
    key = TITLE_WEEKS.key
    # Spark pushes this semi join below the aggregation if the list is small enough to broadcast.
    metrics = _weekly_metrics(inputs.weekly_views(weeks), key).join(
        tracked, "title", "left_semi"
    )
    grid = tracked.select(
        explode_week_ends(weeks).alias("week_end"), "title", "title_id"
    )
    return (
        TITLE_WEEKS.at(spark, out_dir)
        .upsert(fill_grid(grid, key, metrics))
        .read(weeks.ends)
    )


def weekly_channel_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_week_end: date | None = None,
    last_week_end: date | None = None,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Write weekly KPIs, top programmes and top genres for every tracked channel.

    Existing weeks are treated as published and are neither overwritten nor recomputed.
    """
    inputs = Inputs(spark, data_dir, span)
    weeks = CHANNEL_PROFILE.weeks(span, first_week_end, last_week_end)
    table = CHANNEL_WEEKS.at(spark, out_dir)
    key = CHANNEL_WEEKS.key
    missing_weeks = find_missing_weeks(table, inputs.tracked_channels(), weeks)
    grid = inputs.tracked_channels().select(
        explode_week_ends(weeks).alias("week_end"), "channel_id"
    )
    views = inputs.weekly_views(weeks, missing_weeks)
    program_fields = {"label": "title", "channel_name": "channel_name"}
    with cached(
        sum_additive_counts(views, [*key, "title", "channel_name", "category"])
    ) as counts:
        programs = top_programs_by_views(counts, by=key, channel=["channel_name"])
        genres = rank_tags(counts, ["category"], ["views"], by=key, share_of="all")
        records = fill_grid(
            grid,
            key,
            _weekly_metrics(views, key),
            collect_ranked_list(
                programs, key, "top_programs", **program_fields, value="views"
            ),
            collect_ranked_list(
                genres, key, "top_genres", label="tag_value", value="share"
            ),
        )
        stored = table.insert_new(records, weeks.ends).read(weeks.ends)
    return to_long_form(
        stored, key, _CHANNEL_SECTIONS, details=["label", "channel_name"]
    )


def find_missing_weeks(table: StoredTable, tracked: DataFrame, weeks: Weeks) -> DaySet:
    """Return the end dates of weeks in which the table is missing any tracked title or channel."""
    if not table.exists():
        return weeks.ends
    grid = tracked.withColumn("week_end", explode_week_ends(weeks))
    missing_keys = grid.join(table.read(weeks.ends), list(table.spec.key), "left_anti")
    return DaySet.of(missing_keys, "week_end")


def _weekly_metrics(views: DataFrame, key: Sequence[str]) -> DataFrame:
    return audience_kpis(views, key).selectExpr(
        *key,
        "started_views",
        "viewers AS weekly_active_users",
        "total_seconds",
        "minutes_per_user",
        "completions_per_user",
        "completion_ratio",
    )
