"""Audience overlap and affinity analyses for titles and channels."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from viewtally.functions.dates import month_label
from viewtally.operators.graphs import connected_components
from viewtally.operators.grids import fill_grid
from viewtally.operators.loyalty import (
    Loyalty,
    long_views,
    loyal_audience,
    audience_overlap,
    audience_overlap_by_cohort,
)
from viewtally.operators.overlap import greedy_max_coverage, shared_viewers
from viewtally.operators.similarity import build_similarity_edges
from viewtally.operators.skew import salted_lookup_join
from viewtally.periods import Period
from viewtally.settings import HIT_SERIES, REPORTING_SPAN
from viewtally.sources.inputs import Inputs
from viewtally.workspace import materialize

# Follow-up period for lead-out analysis. It is short, so its loyalty threshold is lower.
LATER = Period(date(2017, 8, 27), date(2017, 9, 7))
LATER_LOYALTY = Loyalty(views=2)


def engaged_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    loyalty: Loyalty = Loyalty(),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return the loyal viewers of each title."""
    return loyal_audience(Inputs(spark, data_dir, span).views(), loyalty)


def audience_lead_in(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = HIT_SERIES,
    users: DataFrame | None = None,
    loyalty: Loyalty = Loyalty(),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Compute the overlap of every other title's loyal audience with the target's.

    If ``users``, a DataFrame with a ``user_id`` column, is given, every title is compared with
    those users instead.
    """
    audiences = loyal_audience(Inputs(spark, data_dir, span).views(), loyalty)
    if users is not None:
        return audience_overlap(audiences, users)
    is_target = col("title") == target
    return audience_overlap(audiences.filter(~is_target), audiences.filter(is_target))


def audience_lead_out(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = HIT_SERIES,
    users: DataFrame | None = None,
    candidates: DataFrame | None = None,
    later: Period = LATER,
    loyalty: Loyalty = Loyalty(),
    later_loyalty: Loyalty = LATER_LOYALTY,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Compute the overlap of each candidate's ``later`` audience with the target's loyal audience.

    ``candidates`` is a DataFrame with a ``title`` column and defaults to the tracked titles. If
    ``users``, a DataFrame with a ``user_id`` column, is given, all candidates are compared with
    those users instead.
    """
    inputs = Inputs(spark, data_dir, span)
    is_target = col("title") == target
    titles = inputs.table("tracked_titles") if candidates is None else candidates
    if users is None:
        titles = titles.filter(~is_target)
        users = loyal_audience(inputs.views().filter(is_target), loyalty)
    audiences = loyal_audience(inputs.views(later), later_loyalty)
    return fill_grid(
        titles.select("title").distinct(), ["title"], audience_overlap(audiences, users)
    )


def cohort_lead_in_out(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: DataFrame | None = None,
    later: Period = LATER,
    loyalty: Loyalty = Loyalty(),
    later_loyalty: Loyalty = LATER_LOYALTY,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Compute the overlap of each title's loyal audience with any number of user cohorts.

    ``lead_in`` uses a title's audience over the whole span and ``lead_out`` its audience in the
    later period. ``cohorts`` has rows of ``cohort`` and ``user_id`` and defaults to the subscribers
    of each add-on.
    """
    inputs = Inputs(spark, data_dir, span)
    if cohorts is None:
        cohort_exprs = ["explode(additional_package) AS cohort", "user_id"]
        cohorts = inputs.table("subscribers").selectExpr(*cohort_exprs)

    def is_loyal(rule: Loyalty, period: Period) -> Column:
        return (
            count_if(period.contains("day") & (col("duration") > rule.seconds))
            > rule.views
        )

    audiences = (
        long_views(
            inputs.views(), Loyalty(seconds=min(loyalty.seconds, later_loyalty.seconds))
        )
        .groupBy("title", "user_id")
        .agg(
            is_loyal(loyalty, span).alias("lead_in"),
            is_loyal(later_loyalty, later).alias("lead_out"),
        )
        .unpivot(["title", "user_id"], ["lead_in", "lead_out"], "direction", "loyal")
        .filter("loyal")
    )
    return audience_overlap_by_cohort(
        materialize(audiences), cohorts, by=["direction", "title"]
    )


def title_overlap_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    loyalty: Loyalty = Loyalty(),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Compute loyal audience overlap per pair of tracked titles, as a share of the candidate's."""
    inputs = Inputs(spark, data_dir, span)
    audiences = loyal_audience(inputs.views(), loyalty)
    tracked_audiences = audiences.join(
        inputs.table("tracked_titles"), "title", "left_semi"
    )
    return shared_viewers(tracked_audiences, "title").selectExpr(
        "item_a AS target",
        "item_b AS candidate",
        "viewers_b AS candidate_users",
        "shared_viewers AS overlap_users",
        "shared_viewers / viewers_b AS overlap_share",
    )


def channel_duplication(
    spark: SparkSession, data_dir: str, *, span: Period = REPORTING_SPAN
) -> DataFrame:
    """Compute the monthly audience overlap for each pair of channels."""
    pairs = shared_viewers(
        Inputs(spark, data_dir, span).views(), "channel_id", by=["month"]
    )
    return (
        pairs.filter("item_a < item_b")
        .withColumn("month", month_label())
        .selectExpr(
            "month",
            "item_a AS channel_a",
            "item_b AS channel_b",
            "viewers_a",
            "viewers_b",
            "shared_viewers",
            "shared_viewers / (viewers_a + viewers_b - shared_viewers) AS jaccard",
        )
    )


def max_reach_lineup(
    spark: SparkSession, data_dir: str, *, size: int = 10, span: Period = REPORTING_SPAN
) -> DataFrame:
    """Greedily select channels to maximize their combined reach."""
    return greedy_max_coverage(
        Inputs(spark, data_dir, span).views(), "channel_id", size
    )


def title_audience_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    min_shared: int = 2,
    min_similarity: Fraction = Fraction(1, 5),
    loyalty: Loyalty = Loyalty(),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Cluster titles connected by shared loyal audiences, naming each after its first title."""
    audiences = loyal_audience(Inputs(spark, data_dir, span).views(), loyalty)
    title_viewers = materialize(audiences.select("title", "user_id"))
    nodes = title_viewers.selectExpr("title AS node").distinct()
    edges = build_similarity_edges(title_viewers, min_shared, min_similarity)
    title_clusters = materialize(
        connected_components(nodes, edges).toDF("title", "cluster")
    )
    cluster_sizes = title_clusters.groupBy("cluster").agg(
        expr("count(*) AS cluster_size")
    )
    return salted_lookup_join(title_clusters, {"cluster": cluster_sizes})
