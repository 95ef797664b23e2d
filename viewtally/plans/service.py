"""Service-wide overviews for the anchor week, stored as one record per section."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewtally.operators.catalog import supply_and_demand
from viewtally.operators.habits import users_by_completions, users_by_viewtime
from viewtally.operators.kpis import count_genres
from viewtally.operators.packages import (
    PackageRules,
    classify_packages,
    minutes_per_package,
)
from viewtally.operators.rankings import MIN_COMPLETED_VIEWS, top_k
from viewtally.operators.records import union_all
from viewtally.operators.subscribers import addons_by_tier, conform_subscribers
from viewtally.periods import Period
from viewtally.plans.sections import (
    TIME_SECTIONS,
    Ranking,
    as_section,
    cached_week,
    ranking_sections,
    store_sections,
    time_sections,
)
from viewtally.settings import CHANNEL_PROFILE, REPORTING_SPAN, TITLE_PROFILE
from viewtally.sources.inputs import Inputs
from viewtally.sources.line_files import parse_package_lines
from viewtally.sources.tables import TableSpec

TITLE_SERVICE_OVERVIEW = TableSpec("title/overview", key=["section"])
CHANNEL_SERVICE_OVERVIEW = TableSpec("channel/overview", key=["section"])

# Overview section IDs, with ranking definitions for the ranked sections.
_GENRE_RANKINGS = {
    "genre-by-viewtime": Ranking("category", "minutes", 20),
    "genre-by-completion-ratio": Ranking("category", "completion", 20),
    "genre-by-user-viewtime": Ranking("category", "user_minutes", 20),
}
_TITLE_RANKINGS = {
    **_GENRE_RANKINGS,
    "genre-by-started-views": Ranking("category", "views", 20),
    "device-by-started-views": Ranking("device", "views"),
    "device-by-completion-ratio": Ranking("device", "completion"),
    "location-by-started-views": Ranking("city", "views"),
}
_CHANNEL_RANKINGS = {
    **_GENRE_RANKINGS,
    "channel-by-views": Ranking("channel_name", "views", 20),
    "channel-by-viewtime": Ranking("channel_name", "minutes", 20),
    "channel-by-completion-ratio": Ranking("channel_name", "completion", 20),
    "channel-by-user-viewtime": Ranking("channel_name", "user_minutes", 20),
}
_HABIT_SECTIONS = (
    *TIME_SECTIONS,
    "action-type-overview",
    "user-by-complete-views",
    "user-by-viewtime",
)
_PACKAGE_SECTIONS = (
    "basic-package-user-viewing-time",
    "premium-package-user-viewing-time",
    "user-package-overview",
)


def title_service_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    anchor: date = TITLE_PROFILE.anchor,
    min_finished: int = MIN_COMPLETED_VIEWS,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Store the anchor week's 12 sections on hours, genres, devices, cities and viewer habits."""
    table = TITLE_SERVICE_OVERVIEW.at(spark, out_dir)
    with cached_week(
        Inputs(spark, data_dir, span), anchor, _required_tags(_TITLE_RANKINGS)
    ) as week_views:
        rankings = ranking_sections(
            week_views, _TITLE_RANKINGS, min_finished, share_of="all"
        )
        sections_df = union_all([rankings, _habit_sections(week_views)])
        return store_sections(table, sections_df, [*_TITLE_RANKINGS, *_HABIT_SECTIONS])


def channel_service_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    anchor: date = CHANNEL_PROFILE.anchor,
    min_finished: int = MIN_COMPLETED_VIEWS,
    rules: PackageRules = PackageRules(),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Store the anchor week's 16 sections on hours, channels, genres, viewer habits and packages.

    Two sections have multiple values per label, distinguished by ``series``: ``genre-overview``
    holds each genre's share of ``views`` and of program guide ``titles``, and
    ``user-package-overview`` holds subscriber counts per tier for each add-on combination.
    """
    inputs = Inputs(spark, data_dir, span)
    table = CHANNEL_SERVICE_OVERVIEW.at(spark, out_dir)
    sections = [
        *_CHANNEL_RANKINGS,
        "genre-overview",
        *_HABIT_SECTIONS,
        *_PACKAGE_SECTIONS,
    ]
    unpivot_expr = (
        "stack(2, 'views', view_share, 'titles', guide_share) AS (series, share)"
    )
    with cached_week(inputs, anchor, _required_tags(_CHANNEL_RANKINGS)) as week_views:
        genres = supply_and_demand(
            week_views, inputs.table("guide_entries")
        ).selectExpr("*", unpivot_expr)
        sections_df = union_all(
            [
                ranking_sections(
                    week_views, _CHANNEL_RANKINGS, min_finished, share_of="all"
                ),
                as_section(genres, "genre-overview", "genre", "share", "series"),
                _habit_sections(week_views),
                _package_sections(week_views, inputs, rules),
            ]
        ).select("section", "position", "label", "series", "value")
        return store_sections(table, sections_df, sections)


def library_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Upsert the counts of tracked channels and viewed genres into the channel service overview."""
    inputs = Inputs(spark, data_dir, span)
    counts = {
        "channel-number": inputs.table("tracked_channels").selectExpr("count(*)"),
        "genre-number": count_genres(inputs.views()),
    }
    sections_df = union_all(
        count_df.toDF("number").selectExpr(
            f"'{section}' AS section",
            "1 AS position",
            "string(NULL) AS label",
            "string(NULL) AS series",
            "double(number) AS value",
        )
        for section, count_df in counts.items()
    )
    stored_df = store_sections(
        CHANNEL_SERVICE_OVERVIEW.at(spark, out_dir), sections_df, list(counts)
    )
    return stored_df.selectExpr("section", "bigint(value) AS value")


def _required_tags(rankings: Mapping[str, Ranking]) -> list[str]:
    return ["action_type", *(ranking.tag for ranking in rankings.values())]


def _habit_sections(week_views: DataFrame) -> DataFrame:
    rankings = {"action-type-overview": Ranking("action_type", "minutes")}
    return union_all(
        [
            time_sections(week_views),
            ranking_sections(week_views, rankings, share_of="top"),
            as_section(
                users_by_completions(week_views),
                "user-by-complete-views",
                "label",
                "viewers",
            ),
            as_section(
                users_by_viewtime(week_views), "user-by-viewtime", "label", "viewers"
            ),
        ]
    )


def _package_sections(
    week_views: DataFrame, inputs: Inputs, rules: PackageRules
) -> DataFrame:
    """Build sections for viewing time by billing package and subscribers by add-on and tier."""
    tier_section, addon_section, crosstab_section = _PACKAGE_SECTIONS
    packages = classify_packages(
        parse_package_lines(inputs.table("package_lines")).accepted, rules
    )
    minutes = minutes_per_package(week_views, packages, rules=rules).selectExpr(
        f"if(dimension = 'tier', '{tier_section}', '{addon_section}') AS section",
        "rank AS position",
        "package AS label",
        "minutes_per_user AS value",
    )
    tiers = list(rules.tiers)
    crosstab = addons_by_tier(
        conform_subscribers(inputs.table("subscribers"), tiers), tiers
    )
    totals_df = crosstab.toDF("addon", *tiers).withColumn(
        "subscribers", sum(map(col, tiers))
    )
    long_df = top_k(totals_df, "subscribers", ["addon"], None).unpivot(
        ["rank", "addon"], tiers, "series", "holders"
    )
    return union_all(
        [minutes, as_section(long_df, crosstab_section, "addon", "holders", "series")]
    )
