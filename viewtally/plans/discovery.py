"""Content discovery leaderboards from weekly, monthly and all-time views and stored overviews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from viewtally.operators.filters import in_segment
from viewtally.operators.rankings import (
    MIN_COMPLETED_VIEWS,
    OverviewFilter,
    late_night_programs,
    filter_and_rank_entities,
    top_programs_by_minutes,
    top_programs_by_views,
)
from viewtally.operators.records import union_all
from viewtally.periods import Period
from viewtally.plans import overviews, weekly
from viewtally.plans.sections import (
    Ranking,
    as_section,
    cached_views,
    ranking_sections,
    store_sections,
)
from viewtally.settings import CHANNEL_PROFILE, REPORTING_SPAN, TITLE_PROFILE
from viewtally.sources.inputs import Inputs
from viewtally.sources.line_files import with_channel_names
from viewtally.sources.tables import TableSpec
from viewtally.workspace import output_folder

TITLE_DISCOVERY = TableSpec("title/discovery", key=["board"])
CHANNEL_DISCOVERY = TableSpec("channel/discovery", key=["board"])

# Maps each weekly leaderboard ID to the tag it ranks and the metric it ranks by.
_GENRE_RANKINGS = {
    "genre-completion": Ranking("category", "completion"),
    "genre-viewtime": Ranking("category", "user_minutes"),
}
_TITLE_RANKINGS = {
    **_GENRE_RANKINGS,
    "title-completion": Ranking("title", "completion"),
    "title-viewtime": Ranking("title", "user_minutes"),
}
_CHANNEL_RANKINGS = {
    **_GENRE_RANKINGS,
    "channel-completion": Ranking("channel_id", "completion"),
    "channel-viewtime": Ranking("channel_id", "user_minutes"),
}


def title_discovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    anchor: date = TITLE_PROFILE.anchor,
    genres: Sequence[str] = TITLE_PROFILE.genres,
    popular_views: int = 5000,
    negligible_completion: float = 0.01,
    low_completion: float = 0.3,
    high_completion: float = 0.8,
    min_finished: int = MIN_COMPLETED_VIEWS,
    refresh: bool = True,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Write the title and genre leaderboards, one record per leaderboard.

    Three leaderboards filter the stored title overview: the most popular titles, popular titles
    with low completion, and niche titles with high completion. If ``refresh`` is false, the
    existing overview in ``out_dir`` is reused.
    """
    inputs = Inputs(spark, data_dir, span)
    out_dir = output_folder(spark, out_dir)
    filters = {
        "most-popular": OverviewFilter(order_by="lifetime_views", ascending=False),
        "popular-low": OverviewFilter(
            negligible_completion, low_completion, views_above=popular_views
        ),
        "niche-high": OverviewFilter(
            completion_above=high_completion, views_below=popular_views
        ),
    }
    with _cached_recent_views(inputs, anchor, genres, ["device"]) as recent_views:
        if refresh:
            weekly.weekly_title_kpis(spark, data_dir, out_dir, span=span)
            overviews.store_title_overview(
                inputs, out_dir, _filter_to_week(recent_views, anchor)
            )
        overview = overviews.read_title_overview(inputs, out_dir)
        overview_boards = _filtered_leaderboards(overview, "title", filters)
        view_boards = _view_leaderboards(
            inputs, recent_views, anchor, genres, _TITLE_RANKINGS, min_finished
        )
        entries = union_all([overview_boards, view_boards]).selectExpr(
            "section AS board", "position", "label", "value", "lifetime_views"
        )
        board_names = [*filters, *_view_leaderboard_names(genres, _TITLE_RANKINGS)]
        return store_sections(TITLE_DISCOVERY.at(spark, out_dir), entries, board_names)


def channel_discovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    anchor: date = CHANNEL_PROFILE.anchor,
    genres: Sequence[str] = CHANNEL_PROFILE.genres,
    popular_views: int = 100_000,
    low_completion: float = 0.32,
    high_completion: float = 0.55,
    min_finished: int = MIN_COMPLETED_VIEWS,
    refresh: bool = True,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Write the programme, channel and genre leaderboards, one record per leaderboard.

    Two leaderboards filter the stored channel overview and list every match: popular channels
    with low completion, and channels with high completion. If ``refresh`` is false, the existing
    overview in ``out_dir`` is reused.
    """
    inputs = Inputs(spark, data_dir, span)
    out_dir = output_folder(spark, out_dir)
    filters = {
        "popular-low": OverviewFilter(
            None, low_completion, views_above=popular_views, limit=None
        ),
        "high-completion": OverviewFilter(completion_above=high_completion, limit=None),
    }
    is_channel_board = col("section").isin(
        *filters, "channel-completion", "channel-viewtime"
    )
    with _cached_recent_views(inputs, anchor, genres) as recent_views:
        if refresh:
            weekly.weekly_channel_kpis(spark, data_dir, out_dir, span=span)
            overviews.store_channel_overview(
                inputs, out_dir, _filter_to_week(recent_views, anchor)
            )
        overview = overviews.read_channel_overview(inputs, out_dir)
        overview_boards = _filtered_leaderboards(overview, "channel_id", filters)
        view_boards = _view_leaderboards(
            inputs, recent_views, anchor, genres, _CHANNEL_RANKINGS, min_finished
        )
        entries = union_all([overview_boards, view_boards]).withColumn(
            "channel_id",
            when(is_channel_board, col("label")).otherwise(col("channel_id")),
        )
        enriched = with_channel_names(
            entries, inputs.table("channel_lines")
        ).selectExpr(
            "section AS board",
            "position",
            "label",
            "channel_id",
            "channel_name",
            "value",
        )
        board_names = [*filters, *_view_leaderboard_names(genres, _CHANNEL_RANKINGS)]
        return store_sections(
            CHANNEL_DISCOVERY.at(spark, out_dir), enriched, board_names
        )


def all_time_programs(inputs: Inputs) -> DataFrame:
    """Return the top programmes by viewing time over the full span, shared by all profiles."""
    return top_programs_by_minutes(inputs.views(), limit=20)


def _cached_recent_views(
    inputs: Inputs, anchor: date, genres: Sequence[str], extra_tags: Sequence[str] = ()
) -> AbstractContextManager[DataFrame]:
    """Cache the anchor week's views and the anchor month's views of ``genres`` in one scan."""
    views = inputs.views(Period.month(anchor).widened(after=1))
    recent_views = views.filter(
        Period.week(anchor).contains("day") | col("category").isin(*genres)
    )
    return cached_views(
        recent_views, ["title", "category", "channel_id", "channel_name", *extra_tags]
    )


def _filter_to_week(views: DataFrame, anchor: date) -> DataFrame:
    return views.filter(Period.week(anchor).contains("day"))


def _filtered_leaderboards(
    overview: DataFrame, entity: str, filters: Mapping[str, OverviewFilter]
) -> DataFrame:
    ranked_by_board = {
        board: filter_and_rank_entities(overview, entity, criteria)
        for board, criteria in filters.items()
    }
    return union_all(
        as_section(df, board, entity, "value", "lifetime_views")
        for board, df in ranked_by_board.items()
    )


def _view_leaderboard_names(
    genres: Sequence[str], rankings: Mapping[str, Ranking]
) -> list[str]:
    return ["all-time", "midnight", *rankings, *(f"top-{genre}" for genre in genres)]


def _view_leaderboards(
    inputs: Inputs,
    recent_views: DataFrame,
    anchor: date,
    genres: Sequence[str],
    rankings: Mapping[str, Ranking],
    min_finished: int,
) -> DataFrame:
    """Build the leaderboards that are computed directly from the views."""
    week_views = _filter_to_week(recent_views, anchor)
    month_views = in_segment(
        recent_views.filter(Period.month(anchor).contains("day")), "category", genres
    )
    all_time = all_time_programs(inputs)
    channel_columns = ["channel_id", "channel_name"]
    top_by_genre = top_programs_by_views(
        month_views, by=["category"], channel=channel_columns
    ).selectExpr(
        "'top-' || category AS section",
        "rank AS position",
        "title AS label",
        "double(views) AS value",
        *channel_columns,
    )
    return union_all(
        [
            as_section(all_time, "all-time", "title", "minutes", "channel_id"),
            as_section(
                late_night_programs(week_views),
                "midnight",
                "title",
                "views",
                "channel_id",
            ),
            ranking_sections(week_views, rankings, min_finished),
            top_by_genre,
        ]
    )
