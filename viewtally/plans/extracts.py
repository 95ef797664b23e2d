"""Row-level extracts of views. Duplicate rows are preserved, and lookup joins never fan out."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewtally.functions.measures import COMPLETION_THRESHOLD
from viewtally.operators.filters import (
    in_segment,
    matching,
    filter_by_users,
    filter_completed_views,
)
from viewtally.operators.packages import (
    PackageRules,
    attach_packages,
    classify_packages,
)
from viewtally.operators.subscribers import conform_subscribers
from viewtally.periods import Period
from viewtally.settings import ON_DEMAND, REPORTING_SPAN
from viewtally.sources.inputs import Inputs
from viewtally.sources.line_files import parse_package_lines
from viewtally.sources.tables import TableSpec

PACKAGED_VIEWS = TableSpec("views_with_packages", dated_by="first_event", compact=False)

_VIEW_IDENTITY_COLUMNS = ("user_id", "first_event", "inventory_id")


def filtered_view_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = Period(date(2017, 1, 1), date(2018, 1, 1)),
    predicate: str = "duration < 180",
    columns: Sequence[str] = (
        *_VIEW_IDENTITY_COLUMNS,
        "title",
        "channel_id",
        "action_type",
        "duration",
    ),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return the selected columns of the views in a period that match a SQL predicate."""
    return matching(Inputs(spark, data_dir, span).views(period), predicate, columns)


def finished_view_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    tag: str = "action_type",
    values: Sequence[str] = ON_DEMAND,
    share: float = COMPLETION_THRESHOLD,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return a segment's completed views, by default the on-demand ones rights holders bill for."""
    segment = in_segment(Inputs(spark, data_dir, span).views(), tag, values)
    columns = dict.fromkeys(
        [*_VIEW_IDENTITY_COLUMNS, "title", tag, "duration", "runtime"]
    )
    return filter_completed_views(segment, share).select(*columns)


def cohort_activity_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    users: DataFrame | None = None,
    period: Period = Period(),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Return a cohort's views in a period. ``users`` defaults to that period's new subscribers."""
    inputs = Inputs(spark, data_dir, span)
    if users is None:
        subscribers = conform_subscribers(inputs.table("subscribers"))
        users = subscribers.filter((period & span).contains("first_activity"))
    views = inputs.views(period).select(
        *_VIEW_IDENTITY_COLUMNS, "title", "action_type", "duration"
    )
    return filter_by_users(views, users)


def views_with_packages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: PackageRules = PackageRules(),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Write all views, enriched with each viewer's billing tier and premium add-on."""
    inputs = Inputs(spark, data_dir, span)
    packages = classify_packages(
        parse_package_lines(inputs.table("package_lines")).accepted, rules
    )
    views = attach_packages(
        inputs.views().select(*_VIEW_IDENTITY_COLUMNS, "duration"), packages, rules
    )
    return PACKAGED_VIEWS.at(spark, out_dir).replace(span, views).read(span)
