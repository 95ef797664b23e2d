"""Row filters for views and stored reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists
from pyspark.sql.types import ArrayType

from viewtally.functions.measures import COMPLETION_THRESHOLD, finished
from viewtally.operators.skew import salted_lookup_join
from viewtally.sources.schemas import require_known


def matching(
    df: DataFrame, predicate: Column | str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Filter by ``predicate`` and select ``columns``. The predicate may use unselected columns."""
    require_known("columns", columns or (), df.columns)
    return df.filter(predicate).select(*(columns or df.columns))


def filter_by_values(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Return rows that match all the given column values, using null-safe equality."""
    require_known("columns", values, df.columns)
    for column, value in values.items():
        df = df.filter(col(column).eqNullSafe(value))
    return df


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows where all the given columns are non-null."""
    require_known("columns", columns, df.columns)
    return df.dropna(subset=list(columns))


def between(
    df: DataFrame, column: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return rows where ``column`` is in ``[start, end)``. An omitted bound is not applied.

    The bounds are dates or timezone-naive datetimes.
    """
    require_known("columns", [column], df.columns)
    for operator, bound in ((">=", start), ("<", end)):
        if bound is not None:
            sql_type = "DATE" if type(bound) is date else "TIMESTAMP_NTZ"
            df = df.filter(f"`{column}` {operator} {sql_type} '{bound}'")
    return df


def in_segment(views: DataFrame, tag: str, values: Sequence[str]) -> DataFrame:
    """Return views whose tag is one of ``values`` or, for an array tag, contains one of them."""
    require_known("tags", [tag], views.columns)
    if isinstance(views.schema[tag].dataType, ArrayType):
        return views.filter(exists(tag, lambda item: item.isin(*values)))
    return views.filter(col(tag).isin(*values))


def filter_completed_views(
    views: DataFrame, share: float = COMPLETION_THRESHOLD
) -> DataFrame:
    """Return views where more than ``share`` of a known runtime was watched."""
    return views.filter(finished(share))


def filter_by_users(views: DataFrame, users: DataFrame) -> DataFrame:
    """Semi-join views to a set of users of any size. Duplicate users do not duplicate views."""
    return salted_lookup_join(
        views, {"user_id": users.select("user_id").distinct()}, "left_semi"
    )
