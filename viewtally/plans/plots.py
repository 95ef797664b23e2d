"""Chart series that supplement the channel profile's overview, stored as one record per series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from viewtally.functions.text import series_id
from viewtally.operators.catalog import top_catalog_genres
from viewtally.operators.clock import views_by_hour
from viewtally.operators.filters import in_segment
from viewtally.operators.kpis import audience_kpis
from viewtally.operators.rankings import rank_tags, top_k
from viewtally.operators.records import union_all
from viewtally.periods import Period
from viewtally.plans.sections import as_section, store_sections
from viewtally.settings import CHANNEL_PROFILE, REPORTING_SPAN
from viewtally.sources.inputs import Inputs
from viewtally.sources.line_files import with_channel_names
from viewtally.sources.tables import TableSpec

EXTRA_PLOTS = TableSpec("channel/extra_plots", key=["section"])

_POINT_COLUMNS = ("section", "position", "label", "views", "value")
_GENRES_SUFFIX = "-genre-by-views"
_HOURS_SUFFIX = "hour-of-day"


def vod_genre_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    action_types: Sequence[str] = ("svod", "tvod"),
    anchor: date = CHANNEL_PROFILE.anchor,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Store the top 10 catalog genres per delivery mode for the month before the anchor date."""
    inputs = Inputs(spark, data_dir, span)
    month_views = in_segment(
        inputs.views(Period.month(anchor)), "action_type", action_types
    )
    genres = top_catalog_genres(
        month_views, inputs.table("asset_metadata"), by=["action_type"]
    )
    points = genres.selectExpr(
        f"action_type || '{_GENRES_SUFFIX}'", "rank", "genre", "views", "share"
    ).toDF(*_POINT_COLUMNS)
    sections = [mode + _GENRES_SUFFIX for mode in action_types]
    return store_sections(EXTRA_PLOTS.at(spark, out_dir), points, sections).selectExpr(
        f"left(section, length(section) - {len(_GENRES_SUFFIX)}) AS action_type",
        "position AS rank",
        "label AS genre",
        "views",
        "value AS share",
    )


def supplementary_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    genres: Sequence[str] = CHANNEL_PROFILE.genres,
    anchor: date = CHANNEL_PROFILE.anchor,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Store the week's top channels by engagement, viewers per mode and hourly views per genre."""
    inputs = Inputs(spark, data_dir, span)
    week_views = inputs.views(Period.week(anchor))
    channels = _top_channels_by_engagement(week_views, inputs, limit=20)
    modes = top_k(
        audience_kpis(week_views, ["action_type"]), "viewers", ["action_type"], None
    )
    hourly_views = views_by_hour(
        in_segment(week_views, "category", genres), ["category"]
    ).select(
        series_id("category", _HOURS_SUFFIX),
        expr("hour + 1"),
        expr("string(hour)"),
        "views",
        "share",
    )
    channel_section = "top-channel-by-user-viewtime"
    mode_section = "users-by-action"
    channel_label = "coalesce(channel_name, channel_id)"
    points = union_all(
        [
            hourly_views.toDF(*_POINT_COLUMNS),
            as_section(channels, channel_section, channel_label, "minutes_per_user"),
            as_section(
                modes, mode_section, "action_type", "viewers", "started_views AS views"
            ),
        ]
    )
    hourly_sections = [f"{genre.replace('/', '-')}-{_HOURS_SUFFIX}" for genre in genres]
    return store_sections(
        EXTRA_PLOTS.at(spark, out_dir),
        points,
        [channel_section, mode_section, *hourly_sections],
    )


def channel_engagement(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 20,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return each week's top channels by minutes per viewer, with names from the channel list."""
    inputs = Inputs(spark, data_dir, span)
    return _top_channels_by_engagement(inputs.views(), inputs, limit, by=["week_end"])


def genre_hour_profile(
    spark: SparkSession, data_dir: str, *, span: Period = REPORTING_SPAN
) -> DataFrame:
    """Return the hour-of-day distribution of views per week and genre."""
    views = Inputs(spark, data_dir, span).views().withColumnRenamed("category", "genre")
    hourly_views = views_by_hour(
        views.filter("genre IS NOT NULL"), ["week_end", "genre"]
    )
    series_column = series_id("genre", _HOURS_SUFFIX).alias("series_id")
    return hourly_views.select(
        "week_end", "genre", "hour", series_column, "views", "share"
    )


def viewers_by_action(
    spark: SparkSession, data_dir: str, *, span: Period = REPORTING_SPAN
) -> DataFrame:
    """Return weekly views, viewers and views per viewer for each delivery mode."""
    by = ["week_end", "action_type"]
    kpis = audience_kpis(Inputs(spark, data_dir, span).views(), by)
    return kpis.select(*by, "started_views", "viewers", "views_per_user")


def _top_channels_by_engagement(
    views: DataFrame, inputs: Inputs, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    ranked_df = rank_tags(
        views, ["channel_id"], ["user_minutes"], limit, by
    ).selectExpr(*by, "rank", "tag_value AS channel_id", "value AS minutes_per_user")
    enriched_df = with_channel_names(ranked_df, inputs.table("channel_lines"))
    return enriched_df.select(
        *by, "rank", "channel_id", "channel_name", "minutes_per_user"
    )
