"""Per-viewer activity metrics and viewer distributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from viewtally.functions.bands import FINISHED_VIEW_BANDS, VIEWING_TIME_BANDS, Bands
from viewtally.functions.measures import ADDITIVE_MEASURES, ratio, sum_columns
from viewtally.operators.kpis import sum_additive_counts, with_view_ratios
from viewtally.operators.rankings import count_views, top_k
from viewtally.operators.tags import unpivot_tags

# Views shorter than this many seconds count as zapping (channel surfing).
SHORT_VIEW_SECONDS = 180


def aggregate_viewer_activity(views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate view totals, ``active_days`` and ``last_view_at`` per group and viewer."""
    totals = (
        views.filter("user_id IS NOT NULL")
        .groupBy(*by, "user_id")
        .agg(
            *sum_columns(*ADDITIVE_MEASURES),
            expr("int(count(DISTINCT day)) AS active_days"),
            expr("max(first_event) AS last_view_at"),
        )
    )
    return with_view_ratios(totals)


def most_viewed_tag_values(views: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Return each viewer's most viewed value per tag. ``tags`` maps output columns to tags."""
    identified_views = views.filter("user_id IS NOT NULL")
    unpivoted = unpivot_tags(
        identified_views, list(tags.values()), keep=["user_id", "started_views"]
    )
    top_values = [
        expr(
            f"min_by(tag_value, (-views, tag_value)) FILTER (WHERE tag = '{tag}') AS `{name}`"
        )
        for name, tag in tags.items()
    ]
    return (
        count_views(unpivoted, "user_id", "tag", "tag_value")
        .groupBy("user_id")
        .agg(*top_values)
    )


def users_by_completions(views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count viewers per band of completed views, excluding viewers with no completions."""
    totals = sum_additive_counts(views.filter("completed_views > 0"), [*by, "user_id"])
    return _histogram(totals, "completed_views", FINISHED_VIEW_BANDS, by)


def users_by_viewtime(
    views: DataFrame, days: int | Column = 7, by: Sequence[str] = ()
) -> DataFrame:
    """Count viewers per band of daily viewing time, averaged over the ``days`` a group covers."""
    daily_seconds = expr("coalesce(total_seconds, 0)") / days
    totals = sum_additive_counts(views, [*by, "user_id"]).withColumn(
        "daily_seconds", daily_seconds
    )
    return _histogram(totals, "daily_seconds", VIEWING_TIME_BANDS, by)


def _histogram(
    totals: DataFrame, measure: str, bands: Bands, by: Sequence[str]
) -> DataFrame:
    """Return ``rank``, ``label`` and ``viewers`` for each non-empty band, ranked lowest first."""
    counts = (
        totals.filter("user_id IS NOT NULL")
        .groupBy(*by, bands.number(measure).alias("band"))
        .agg(expr("count(*) AS viewers"))
    )
    ranked = top_k(counts, "band", (), len(bands.labels), by, ascending=True)
    label = bands.label("band").alias("label")
    return ranked.select(*by, "rank", label, "viewers")


def aggregate_short_views(
    views: DataFrame, by: Sequence[str], threshold_seconds: int = SHORT_VIEW_SECONDS
) -> DataFrame:
    """Count views under ``threshold_seconds``, and viewers with only such views, per group."""
    return (
        views.filter("duration IS NOT NULL")
        .groupBy(*by, "user_id")
        .agg(
            expr("count(*) AS views"),
            expr(f"count_if(duration < {threshold_seconds}) AS short_views"),
        )
        .groupBy(*by)
        .agg(
            *sum_columns("views", "short_views"),
            ratio(F.sum("short_views"), F.sum("views")).alias("short_share"),
            expr(
                "count(user_id) FILTER (WHERE short_views = views) AS zapping_viewers"
            ),
        )
    )
