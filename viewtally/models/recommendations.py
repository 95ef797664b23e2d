"""Recommend unseen titles to each viewer based on their genre preferences.

The model assumes a viewer picks a genre by personal preference, then a title within that genre by
overall popularity. Preferences are the viewer's observed genre distribution, smoothed towards the
global distribution when their history is sparse.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from viewtally.models import evaluation
from viewtally.operators.rankings import count_views, rank_all, top_k
from viewtally.operators.records import union_all
from viewtally.operators.skew import salted_lookup_join, shuffle_partition_count
from viewtally.periods import Period
from viewtally.settings import REPORTING_SPAN
from viewtally.sources.inputs import Inputs
from viewtally.sources.tables import TableSpec
from viewtally.workspace import materialize, output_folder

RECOMMENDATIONS = TableSpec("title_recommendations/lists", key=["user_id", "rank"])
RECOMMENDATION_QUALITY = TableSpec("title_recommendations/quality")

# Total interest score at which a viewer's genre distribution has the same weight as the prior.
_TASTE_PRIOR_WEIGHT = 30

_LANES_PER_TASK = 4


def title_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = date(2017, 8, 1),
    limit: int = 10,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Write and return each viewer's top unseen titles, trained on views before ``cutoff``.

    ``score`` is the predicted probability that the viewer picks the title next. Hit counts on the
    holdout period are also written, for both the model and a popularity baseline.
    """
    inputs = Inputs(spark, data_dir, span)
    out_dir = output_folder(spark, out_dir)
    training = inputs.views(Period(end=cutoff)).dropna(subset=["user_id", "title"])
    counts = count_views(training, "user_id", "title")
    seen = materialize(counts.withColumn("interest", _interest_score()))
    rankings = _build_title_rankings(training, seen)
    table = RECOMMENDATIONS.at(spark, out_dir).overwrite(
        _recommend_by_taste(seen, rankings, limit)
    )

    recs_by_method = {
        "taste": table.read(),
        "popularity": _recommend_by_popularity(seen, rankings, limit),
    }
    hits = _count_hits(recs_by_method, inputs.views(Period(cutoff)))
    evaluation.report_quality(RECOMMENDATION_QUALITY.at(spark, out_dir), hits)
    return table.read()


def _interest_score() -> Column:
    """Log-scale view counts so that repeat playback, such as at a venue, does not dominate.

    Scores are rounded down to multiples of 1/1024. Their sums are exact in any order, which keeps
    ties between titles deterministic across runs.
    """
    return expr("floor(log1p(views) * 1024) / 1024")


def _build_title_rankings(views: DataFrame, seen: DataFrame) -> DataFrame:
    """Rank each title in three lists (``shelf``): its most common genre, ``all`` and ``popular``.

    The ranking metric, ``appeal``, is total interest for the first two and viewer count for the last.
    """
    primary_genre = "min_by(category, (category IS NULL, -views, category))"
    genres = (
        count_views(views, "title", "category")
        .groupBy("title")
        .agg(expr(f"concat_ws(' ', 'genre', {primary_genre}) AS genre"))
    )
    title_scores = (
        seen.groupBy("title")
        .agg(expr("sum(interest) AS interest"), expr("double(count(*)) AS viewers"))
        .join(genres, "title")
        .selectExpr(
            "title",
            "stack(3, genre, interest, 'all', interest, 'popular', viewers) AS (shelf, appeal)",
        )
    )
    return materialize(rank_all(title_scores, "appeal", ["title"], by=["shelf"]))


def _unseen_candidates(
    seen_counts: DataFrame, seen: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    """Return at least the top ``limit`` unseen titles for each viewer and ranking.

    A viewer who needs rank n also needs every earlier rank, so rank n has at most 1/n of the rows.
    The salt bucket count scales to match, so an average task can fit several of the largest buckets.
    """
    num_salts = f"ceil({_LANES_PER_TASK * shuffle_partition_count(seen_counts)} / greatest(rank, {limit}))"
    salted_rankings = rankings.withColumn(
        "lane", expr(f"explode(sequence(0, {num_salts} - 1))")
    )
    return (
        seen_counts.withColumn(
            "rank", expr(f"explode(sequence(1, seen_titles + {limit}))")
        )
        .withColumn("lane", expr(f"pmod(xxhash64(user_id), {num_salts})"))
        .join(salted_rankings, ["shelf", "rank", "lane"])
        .join(seen, ["user_id", "title"], "left_anti")
    )


def _recommend_by_taste(seen: DataFrame, rankings: DataFrame, limit: int) -> DataFrame:
    """Return each viewer's exact top unseen titles without scoring the full catalogue.

    Title order within a genre is the same for all viewers. Candidates can therefore be limited to
    the top unseen titles in each genre the viewer watches and in the overall ranking.
    """
    rankings = rankings.filter("shelf != 'popular'")
    ranking_totals = rankings.groupBy("shelf").agg(expr("sum(appeal) AS shelf_appeal"))
    preferences = (
        salted_lookup_join(seen, {"title": rankings.select("title", "shelf")}, "inner")
        .groupBy("user_id", "shelf")
        .agg(expr("count(*) AS seen_titles"), expr("sum(interest) AS interest"))
    )
    prior_weight = _TASTE_PRIOR_WEIGHT / seen.select(F.sum("interest")).scalar()
    personal_weight = expr("max(if(shelf = 'all', 0, interest / shelf_appeal))")
    weighted = (
        _unseen_candidates(
            preferences,
            seen,
            salted_lookup_join(rankings, {"shelf": ranking_totals}),
            limit,
        )
        .groupBy("user_id", "title", "appeal")
        .agg(personal_weight.alias("personal"))
        .withColumn("weight", col("appeal") * (prior_weight + col("personal")))
    )
    totals = seen.groupBy("user_id").agg(
        expr(f"sum(interest) + {_TASTE_PRIOR_WEIGHT} AS total")
    )
    top_titles = top_k(weighted, "weight", ["title"], limit, by=["user_id"]).join(
        totals, "user_id"
    )
    return top_titles.selectExpr("user_id", "rank", "title", "weight / total AS score")


def _recommend_by_popularity(
    seen: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    """Return each viewer's top unseen titles by viewer count."""
    seen_counts = seen.groupBy("user_id").agg(
        expr("count(*) AS seen_titles"), expr("'popular' AS shelf")
    )
    return top_k(
        _unseen_candidates(seen_counts, seen, rankings, limit),
        "appeal",
        ["title"],
        limit,
        by=["user_id"],
    )


def _count_hits(
    recs_by_method: dict[str, DataFrame], holdout_views: DataFrame
) -> DataFrame:
    """Count each method's recommendations and how many were watched in the holdout period."""
    watched = holdout_views.selectExpr("user_id", "title", "true AS watched").distinct()
    recommended = union_all(
        df.selectExpr(f"'{method}' AS method", "user_id", "title")
        for method, df in recs_by_method.items()
    )
    return (
        recommended.join(watched, ["user_id", "title"], "left")
        .groupBy("method")
        .agg(expr("count(*) AS recommended"), expr("count(watched) AS hits"))
    )
