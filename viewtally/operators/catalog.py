"""Viewing metrics joined with the on-demand catalogue and the programme guide.

Views are aggregated per asset before joining the catalogue, so popular assets do not skew joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from viewtally.functions.measures import ratio
from viewtally.operators.kpis import with_share
from viewtally.operators.rankings import count_views, rank_tags, top_k
from viewtally.workspace import materialize


def asset_genre_counts(assets: DataFrame) -> DataFrame:
    """Count catalogue ``entries`` per genre, with their ``share`` of ``all_entries``."""
    return _genre_counts(assets, col("genre"))


def guide_genre_counts(guide: DataFrame) -> DataFrame:
    """Count guide entries like ``asset_genre_counts``. An entry counts once per distinct genre."""
    return _genre_counts(guide, expr("explode(array_distinct(category.value))"))


def _genre_counts(entries: DataFrame, genre: Column) -> DataFrame:
    return (
        entries.select(genre.alias("genre"))
        .filter("genre IS NOT NULL")
        .groupBy("genre")
        .agg(expr("count(*) AS entries"))
        .withColumn("all_entries", entries.selectExpr("count(*)").scalar())
        .withColumn("share", ratio("entries", "all_entries"))
    )


def supply_and_demand(
    views: DataFrame, guide: DataFrame, limit: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Compare the most viewed genres' share of all views with their share of all guide entries."""
    demand = rank_tags(
        views, ["category"], ["views"], limit, by, share_of="all"
    ).selectExpr(
        *by,
        "rank",
        "tag_value AS genre",
        "bigint(value) AS views",
        "share AS view_share",
    )
    supply = guide_genre_counts(guide).selectExpr(
        "genre", "entries AS guide_count", "share AS guide_share"
    )
    joined = demand.join(supply, "genre", "left").fillna(
        0, ["guide_count", "guide_share"]
    )
    return joined.select(*demand.columns, "guide_count", "guide_share")


def top_assets(
    views: DataFrame, assets: DataFrame, limit: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Return the most viewed (asset, ``provider``) pairs, with the catalogue ``title`` if listed.

    The top rows are materialized so Spark knows their size and broadcasts them in the catalogue join.
    """
    asset_views = views.filter("inventory_id IS NOT NULL").withColumnRenamed(
        "channel_name", "provider"
    )
    counts = count_views(asset_views, *by, "inventory_id", "provider")
    top_ranked = materialize(
        top_k(counts, "views", ["inventory_id", "provider"], limit, by)
    )
    titles = assets.select("inventory_id", "title").join(
        top_ranked, "inventory_id", "left_semi"
    )
    with_titles = top_ranked.join(titles, "inventory_id", "left")
    return with_titles.select(*by, "rank", "inventory_id", "provider", "title", "views")


def top_catalog_genres(
    views: DataFrame, assets: DataFrame, limit: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the most viewed catalogue genres and their share of views with a catalogue genre."""
    genres = (
        count_views(views, *by, "inventory_id")
        .join(
            assets.filter("genre != ''").select("inventory_id", "genre"), "inventory_id"
        )
        .groupBy(*by, "genre")
        .agg(expr("sum(views) AS views"))
    )
    ranked = top_k(with_share(genres, "views", by), "views", ["genre"], limit, by)
    return ranked.select(*by, "rank", "genre", "views", "share")


def utilisation(views: DataFrame, assets: DataFrame, percent: int = 80) -> DataFrame:
    """Count each genre's viewed assets and the fewest needed to cover ``percent`` of its views.

    To avoid sorting individual assets, the cumulative sum runs over a histogram of view counts.
    A genre with n views has fewer than sqrt(2n) + 1 distinct counts.
    """
    histogram = (
        assets.filter("genre != ''")
        .join(count_views(views, "inventory_id"), "inventory_id", "left")
        .groupBy("genre", expr("coalesce(views, 0) AS views_each"))
        .agg(expr("count(*) AS assets"))
        .withColumn("views", expr("views_each * assets"))
    )
    genre_views = "sum(views) OVER (PARTITION BY genre)"
    preceding_views = (
        "sum(views) OVER (PARTITION BY genre ORDER BY views_each DESC) - views"
    )
    remaining_views = f"({percent} * {genre_views} + 99) DIV 100 - ({preceding_views})"
    assets_needed = (
        "if(missing > 0, least(assets, (missing + views_each - 1) DIV views_each), 0)"
    )
    return (
        histogram.withColumn("missing", expr(remaining_views))
        .groupBy("genre")
        .agg(
            expr("sum(assets) AS assets"),
            expr("sum(if(views_each > 0, assets, 0)) AS viewed_assets"),
            expr("sum(views) AS views"),
            expr(f"sum({assets_needed}) AS assets_for_{percent}"),
        )
    )
