"""Column expressions that define the audience measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_divide

# A view counts as completed when its duration exceeds this fraction of the runtime.
COMPLETION_THRESHOLD = 0.9

# Measures that can be summed across any partitioning of the views, then stored and rolled up.
ADDITIVE_MEASURES = (
    "started_views",
    "total_seconds",
    "completed_views",
    "views_with_runtime",
)


def finished(threshold: float = COMPLETION_THRESHOLD) -> Column:
    """Return whether a view was completed; false if its duration or runtime is null."""
    return expr(f"coalesce(duration > {float(threshold)}D * runtime, false)")


def per_view_measures() -> dict[str, Column]:
    """Return a single view's contribution to each of the ``ADDITIVE_MEASURES``."""
    return {
        "started_views": expr("1L"),
        "total_seconds": expr("duration"),
        "completed_views": finished().cast("bigint"),
        "views_with_runtime": expr("bigint(runtime IS NOT NULL)"),
    }


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name and coalescing a null sum to 0."""
    return [expr(f"coalesce(sum(`{column}`), 0) AS `{column}`") for column in columns]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def minutes_per(seconds_col: str, viewers_col: str) -> Column:
    """Return minutes per viewer, using a single division so equal rates tie exactly in rankings."""
    return ratio(seconds_col, expr(f"60 * `{viewers_col}`"))


def whole_minutes(seconds_col: str) -> Column:
    """Convert seconds to minutes, rounding down."""
    return expr(f"floor(coalesce(`{seconds_col}`, 0) / 60)")
