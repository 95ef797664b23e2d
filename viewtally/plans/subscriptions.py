"""Analyses of subscription tiers, add-ons and viewing behavior by package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtally.operators.packages import (
    Addon,
    PackageRules,
    parse_package_codes,
    classify_packages,
    find_package_mismatches,
    minutes_per_package,
)
from viewtally.operators.subscribers import (
    addons_by_tier,
    conform_subscribers,
    subscriber_growth,
    tier_mix,
    users_by_addons,
    users_by_tier,
)
from viewtally.periods import Period
from viewtally.settings import REPORTING_SPAN
from viewtally.sources.inputs import Inputs
from viewtally.sources.line_files import parse_package_lines

# Covers every billed add-on, whereas the reporting rules distinguish only the premium ones.
BILLING_RULES = PackageRules(
    addons=(
        Addon("FILM"),
        Addon("JUNIOR"),
        Addon("SPORT", unless="SPORT_B"),
        Addon("WORLD"),
    ),
    tier_marks={"T2": "_T2", "T3": "_T3"},
)


def subscribers_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of subscribers in each basic tier."""
    return users_by_tier(_load_subscribers(spark, data_dir))


def package_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers by add-on combination and basic tier."""
    return addons_by_tier(_load_subscribers(spark, data_dir))


def addon_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of add-on subscribers for each add-on combination."""
    return users_by_addons(_load_subscribers(spark, data_dir))


def daily_subscriber_growth(
    spark: SparkSession, data_dir: str, *, span: Period = REPORTING_SPAN
) -> DataFrame:
    """Return trailing-week and cumulative signup counts for each day."""
    return subscriber_growth(_load_subscribers(spark, data_dir), span)


def minutes_by_package(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: PackageRules = PackageRules(),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return weekly viewing time per viewer for each billing tier and premium add-on."""
    inputs = Inputs(spark, data_dir, span)
    packages = classify_packages(
        parse_package_lines(inputs.table("package_lines")).accepted, rules
    )
    return minutes_per_package(inputs.views(), packages, ["week_end"], rules).drop(
        "rank"
    )


def package_reconciliation(
    spark: SparkSession, data_dir: str, *, rules: PackageRules = BILLING_RULES
) -> DataFrame:
    """Return users whose billing and subscription records differ, or who are missing either."""
    inputs = Inputs(spark, data_dir)
    billing_df = parse_package_codes(
        parse_package_lines(inputs.table("package_lines")).accepted, rules
    )
    return find_package_mismatches(
        billing_df, conform_subscribers(inputs.table("subscribers"), rules.tiers)
    )


def genre_package_mix(
    spark: SparkSession, data_dir: str, *, span: Period = REPORTING_SPAN
) -> DataFrame:
    """Compare the tier mix of each genre's viewers and non-viewers, excluding null tiers."""
    views = Inputs(spark, data_dir, span).views().withColumnRenamed("category", "genre")
    subscribers = _load_subscribers(spark, data_dir).filter("tier IS NOT NULL")
    return tier_mix(views.filter("genre IS NOT NULL"), subscribers, by=["genre"])


def _load_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_subscribers(Inputs(spark, data_dir).table("subscribers"))
