"""Subscription tiers and premium add-ons derived from billing package codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from viewtally.functions.measures import minutes_per, sum_columns
from viewtally.functions.text import ADDON_SEPARATOR, NO_ADDON, addon_label
from viewtally.operators.kpis import sum_additive_counts
from viewtally.operators.skew import salted_lookup_join
from viewtally.settings import TIERS


@dataclass(frozen=True)
class Addon:
    """An add-on granted by any package code that contains ``name`` but not ``unless``."""

    name: str
    unless: str | None = None

    def granted_by(self, code: Column) -> Column:
        matches_name = code.contains(self.name)
        return (
            matches_name
            if self.unless is None
            else matches_name & ~code.contains(self.unless)
        )


@dataclass(frozen=True)
class PackageRules:
    """Rules for parsing package codes. Users with no higher-tier code default to the first tier.

    A code matches a tier if it contains the tier's ``tier_marks`` entry, or the tier's name when
    there is no entry.
    """

    tiers: tuple[str, ...] = TIERS
    addons: tuple[Addon, ...] = (Addon("SPORT", unless="SPORT_B"), Addon("FILM"))
    tier_marks: Mapping[str, str] | None = None

    @property
    def defaults(self) -> dict[str, str]:
        return {"tier": self.tiers[0], "addon": NO_ADDON}

    @property
    def addon_labels(self) -> list[str]:
        """Labels for every combination of add-ons, from none to all."""
        names = [addon.name for addon in self.addons]
        subsets = [
            subset
            for size in range(len(names) + 1)
            for subset in combinations(names, size)
        ]
        return [ADDON_SEPARATOR.join(subset) or NO_ADDON for subset in subsets]


def parse_package_codes(
    codes: DataFrame, rules: PackageRules = PackageRules()
) -> DataFrame:
    """Derive each user's ``tier``, ``addons`` array and ``line_count`` from the ``code`` column."""
    code = col("code")
    tier_markers = rules.tier_marks or {}
    higher_tiers = reversed(rules.tiers[1:])
    tier_exprs = [
        when(bool_or(code.contains(tier_markers.get(tier, tier))), tier)
        for tier in higher_tiers
    ]
    addon_exprs = [
        when(bool_or(addon.granted_by(code)), addon.name) for addon in rules.addons
    ]
    return codes.groupBy("user_id").agg(
        coalesce(*tier_exprs, lit(rules.tiers[0])).alias("tier"),
        array_compact(array(*addon_exprs).cast("array<string>")).alias("addons"),
        expr("count(*) AS line_count"),
    )


def classify_packages(
    codes: DataFrame, rules: PackageRules = PackageRules()
) -> DataFrame:
    """Apply ``parse_package_codes`` and combine each user's add-ons into one ``addon`` label."""
    label = addon_label("addons").alias("addon")
    return parse_package_codes(codes, rules).select(
        "user_id", "tier", label, "line_count"
    )


def find_package_mismatches(billed: DataFrame, listed: DataFrame) -> DataFrame:
    """Return users whose ``tier`` or ``addons`` differ between two sources, with a ``finding``."""

    def normalize_source(users: DataFrame, prefix: str) -> DataFrame:
        addons_sql = f"sort_array(array_distinct(addons)) AS {prefix}_addons"
        return users.selectExpr("user_id", f"tier AS {prefix}_tier", addons_sql)

    tier_differs = expr("NOT billed_tier <=> listed_tier")
    addons_differ = expr("billed_addons != listed_addons")
    finding = (
        when(isnull("billed_addons"), "not_billed")
        .when(isnull("listed_addons"), "not_listed")
        .when(tier_differs & addons_differ, "tier_and_addons")
        .when(tier_differs, "tier")
        .when(addons_differ, "addons")
    )
    joined = normalize_source(billed, "billed").join(
        normalize_source(listed, "listed"), "user_id", "full"
    )
    mismatches = joined.withColumn("finding", finding).dropna(subset=["finding"])
    return mismatches.select(
        "user_id",
        "finding",
        "billed_tier",
        "listed_tier",
        "billed_addons",
        "listed_addons",
    )


def attach_packages(
    views: DataFrame, packages: DataFrame, rules: PackageRules = PackageRules()
) -> DataFrame:
    """Add ``tier`` and ``addon`` to every view. Unknown users get the lowest tier and no add-on."""
    enriched = salted_lookup_join(
        views, {"user_id": packages.select("user_id", "tier", "addon")}
    )
    return enriched.fillna(rules.defaults)


def minutes_per_package(
    views: DataFrame,
    packages: DataFrame,
    by: Sequence[str] = (),
    rules: PackageRules = PackageRules(),
) -> DataFrame:
    """Compute minutes per viewer for every tier and add-on combination, in groups that have views.

    Returns ``dimension`` (tier or addon), ``rank`` (position in ``rules``), ``package``,
    ``viewers`` and ``minutes_per_user``. Viewers with no known duration are excluded. Views are
    aggregated per viewer before the join, so high-volume accounts do not skew it.
    """
    package_totals = (
        sum_additive_counts(views, [*by, "user_id"])
        .join(packages, "user_id", "left")
        .fillna(rules.defaults)
        .groupBy(*by, "tier", "addon")
        .agg(
            expr("count(user_id, total_seconds) AS viewers"),
            expr("sum(total_seconds) FILTER (WHERE user_id IS NOT NULL) AS seconds"),
        )
    )
    packages_by_dimension = create_map(
        lit("tier"), lit(list(rules.tiers)), lit("addon"), lit(rules.addon_labels)
    )
    matches_package = "package = if(dimension = 'tier', tier, addon)"
    return (
        package_totals.select(
            "*", explode(packages_by_dimension).alias("dimension", "offered")
        )
        .selectExpr("*", "posexplode(offered) AS (index, package)")
        .withColumns(
            {c: expr(f"if({matches_package}, {c}, 0)") for c in ("viewers", "seconds")}
        )
        .groupBy(*by, "dimension", expr("index + 1 AS rank"), "package")
        .agg(*sum_columns("viewers", "seconds"))
        .withColumn("minutes_per_user", minutes_per("seconds", "viewers"))
        .drop("seconds")
    )
