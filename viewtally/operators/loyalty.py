"""Loyal audiences per title and their overlap with target audiences."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from viewtally.functions.measures import ratio
from viewtally.operators.grids import fill_grid
from viewtally.operators.skew import salted_lookup_join, shuffle_partition_count


@dataclass(frozen=True)
class Loyalty:
    """Loyalty thresholds: more than ``views`` views of a title, each longer than ``seconds``."""

    views: int = 3
    seconds: int = 1800


def long_views(views: DataFrame, loyalty: Loyalty = Loyalty()) -> DataFrame:
    """Return views that exceed the loyalty duration threshold and have a title and user."""
    return views.filter(f"duration > {loyalty.seconds}").dropna(
        subset=["title", "user_id"]
    )


def loyal_audience(views: DataFrame, loyalty: Loyalty = Loyalty()) -> DataFrame:
    """Return one row per title and loyal viewer, with ``long_views`` and ``long_seconds``."""
    return (
        long_views(views, loyalty)
        .groupBy("title", "user_id")
        .agg(expr("count(*) AS long_views"), expr("sum(duration) AS long_seconds"))
        .filter(f"long_views > {loyalty.views}")
    )


def audience_overlap(audiences: DataFrame, target: DataFrame) -> DataFrame:
    """Compute the share of each title's viewers in ``audiences`` who are also in ``target``."""
    target_users = target.selectExpr("user_id", "true AS in_target").distinct()
    return (
        audiences.join(target_users, "user_id", "left")
        .groupBy("title")
        .agg(expr("count(*) AS pool_users"), expr("count(in_target) AS overlap_users"))
        .withColumn("overlap_share", ratio("overlap_users", "pool_users"))
    )


def audience_overlap_by_cohort(
    audiences: DataFrame, cohorts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute ``audience_overlap`` for every ``cohort`` and every group in ``audiences``.

    Both inputs may be of any size, and ``audiences`` is scanned more than once. Cohorts and groups
    are cross joined on a salt: groups are hashed into one bucket per shuffle partition, and each
    cohort name is replicated to every bucket.
    """
    members = cohorts.select("cohort", "user_id").dropna().distinct()
    num_buckets = shuffle_partition_count(audiences)
    cohort_names = members.select("cohort").distinct()
    audience_sizes = audiences.groupBy(*by).agg(expr("count(*) AS pool_users"))
    grid = audience_sizes.withColumn("lane", pmod(F.hash(*by), lit(num_buckets))).join(
        cohort_names.withColumn(
            "lane", expr(f"explode(sequence(0, {num_buckets - 1}))")
        ),
        "lane",
    )
    overlaps = (
        salted_lookup_join(audiences, {"user_id": members}, "inner")
        .groupBy("cohort", *by)
        .agg(expr("count(*) AS overlap_users"))
    )
    filled = fill_grid(grid.drop("lane"), ["cohort", *by], overlaps)
    return filled.withColumn("overlap_share", ratio("overlap_users", "pool_users"))
