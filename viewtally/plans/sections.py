"""Shared helpers for reports stored as one record per section."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from viewtally.functions.measures import ADDITIVE_MEASURES
from viewtally.operators.clock import as_shares, time_profile
from viewtally.operators.rankings import MIN_COMPLETED_VIEWS, rank_tags
from viewtally.operators.records import from_sections, to_long_form, to_sections
from viewtally.periods import Period
from viewtally.sources.inputs import Inputs
from viewtally.sources.tables import StoredTable
from viewtally.workspace import cached

TIME_SECTIONS = {"hour-of-day": "hour_of_day", "day-of-week": "day_of_week"}


class Ranking(NamedTuple):
    """Definition of a section listing a tag's top values by a ranking metric."""

    tag: str
    metric: str
    limit: int = 10


def cached_week(
    inputs: Inputs, anchor: date, tags: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    """Cache the anchor week's views with only the given tags, so sections share a single read."""
    return cached_views(inputs.views(Period.week(anchor)), tags)


def cached_views(
    views: DataFrame, tags: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    """Cache the day, hour, user, tag and additive measure columns of ``views`` within a context."""
    return cached(
        views.select(
            *dict.fromkeys(["day", "hour", "user_id", *tags, *ADDITIVE_MEASURES])
        )
    )


def time_sections(views: DataFrame) -> DataFrame:
    """Return the share of views by hour and by weekday, in long form."""
    return to_long_form(as_shares(time_profile(views)), [], TIME_SECTIONS)


def ranking_sections(
    views: DataFrame,
    rankings: Mapping[str, Ranking],
    min_finished: int = MIN_COMPLETED_VIEWS,
    share_of: str | None = None,
) -> DataFrame:
    """Build multiple ranking sections in long form from a single pass over the views.

    If ``share_of`` is set, views and minutes are returned as shares; see ``rank_tags``.
    """
    tags, metrics, limits = zip(*rankings.values())
    per_user_tags = [
        tag for tag, metric in zip(tags, metrics) if metric == "user_minutes"
    ]
    ranked_df = rank_tags(
        views, tags, metrics, max(limits), (), min_finished, share_of, per_user_tags
    )
    when_clauses = " ".join(
        f"WHEN tag = '{tag}' AND metric = '{metric}' AND rank <= {limit} THEN '{section}'"
        for section, (tag, metric, limit) in rankings.items()
    )
    return ranked_df.selectExpr(
        f"CASE {when_clauses} END AS section",
        "rank AS position",
        "tag_value AS label",
        "coalesce(share, value) AS value" if share_of else "value",
    ).filter("section IS NOT NULL")


def as_section(
    df: DataFrame, section: str, label: str, value: str, *detail_columns: str
) -> DataFrame:
    """Convert ranked rows to a long-form section, also selecting any ``detail_columns``."""
    return df.withColumn("section", lit(section)).selectExpr(
        "section",
        "rank AS position",
        f"{label} AS label",
        f"double({value}) AS value",
        *detail_columns,
    )


def store_sections(
    table: StoredTable, df: DataFrame, sections: Sequence[str]
) -> DataFrame:
    """Upsert each given section in full and read it back, leaving other sections unchanged."""
    (key,) = table.spec.key
    return from_sections(
        table.upsert(to_sections(df, key, sections)).read(), key, sections
    )
