"""Distribution of view start times by hour of day and day of week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, lit, posexplode, struct, weekday, zip_with

from viewtally.functions.dates import HOURS, WEEKDAYS
from viewtally.functions.measures import ratio


def time_profile(views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return view counts as arrays: ``hour_of_day`` from hour 0 and ``day_of_week`` from Monday."""
    return (
        views.withColumn("weekday", weekday("day"))
        .groupBy(*by)
        .agg(
            hour_counts(),
            _slot_counts("weekday", len(WEEKDAYS)).alias("day_of_week"),
        )
    )


def hour_counts() -> Column:
    """Aggregate views into the ``hour_of_day`` array, ignoring rows with a null ``hour``."""
    return _slot_counts("hour", len(HOURS)).alias("hour_of_day")


def as_shares(profile: DataFrame) -> DataFrame:
    """Convert a time profile's counts to labelled arrays of shares."""
    return profile.withColumns(
        {
            "hour_of_day": _labelled_shares("hour_of_day", HOURS),
            "day_of_week": _labelled_shares("day_of_week", WEEKDAYS),
        }
    )


def views_by_hour(views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return 24 rows per group, with ``hour``, ``views`` and ``share``."""
    return _slot_rows(time_profile(views, by), by, "hour_of_day", "hour")


def views_by_weekday(views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return 7 rows per group, with ``weekday`` (0 is Monday), ``label``, ``views`` and ``share``."""
    weekday_counts = _slot_rows(time_profile(views, by), by, "day_of_week", "weekday")
    label = get(lit(list(WEEKDAYS)), "weekday")
    return weekday_counts.select(*by, "weekday", label.alias("label"), "views", "share")


def _slot_counts(slot_col: str, num_slots: int) -> Column:
    counts = (
        f"coalesce(sum(if({slot_col} = {slot}, started_views, 0)), 0)"
        for slot in range(num_slots)
    )
    return expr(f"array({', '.join(counts)})")


def _total(counts_col: str) -> Column:
    return expr(f"aggregate({counts_col}, 0L, (total, views) -> total + views)")


def _labelled_shares(counts_col: str, labels: Sequence[str]) -> Column:
    return zip_with(
        lit(list(labels)),
        counts_col,
        lambda label, views: struct(
            label.alias("label"), ratio(views, _total(counts_col)).alias("value")
        ),
    )


def _slot_rows(
    profile: DataFrame, by: Sequence[str], counts_col: str, slot_col: str
) -> DataFrame:
    return (
        profile.withColumn("total", _total(counts_col))
        .select(*by, "total", posexplode(counts_col).alias(slot_col, "views"))
        .select(*by, slot_col, "views", ratio("views", "total").alias("share"))
    )
