"""Dense key grids, so that days and titles with no views are reported with zeros."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, explode, expr, lit
from pyspark.sql.types import ArrayType

from viewtally.functions.dates import HOURS, WEEKDAYS, explode_days, explode_week_ends
from viewtally.periods import Period, Weeks

# Fixed-length count arrays, which are zero-filled when there is no data.
_ARRAY_LENGTHS = {"hour_of_day": len(HOURS), "day_of_week": len(WEEKDAYS)}


def explode_values(values: Sequence[str]) -> Column:
    """Explode a short list of literals into one row per distinct value."""
    return explode(lit(list(dict.fromkeys(values))).cast("array<string>"))


def day_grid(spark: SparkSession, days: Period) -> DataFrame:
    """Return one row per ``day``."""
    return _single_row_df(spark).select(explode_days(days).alias("day"))


def week_grid(spark: SparkSession, weeks: Weeks) -> DataFrame:
    """Return one row per ``week_end``."""
    return _single_row_df(spark).select(explode_week_ends(weeks).alias("week_end"))


def value_grid(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    """Return one row per distinct value in ``values``."""
    return _single_row_df(spark).select(explode_values(values).alias(column))


def fill_grid(
    grid: DataFrame, join_keys: Sequence[str], *metric_dfs: DataFrame
) -> DataFrame:
    """Left-join ``metric_dfs`` onto ``grid``, filling missing values with 0 or a default array."""
    filled = grid
    for metric_df in metric_dfs:
        filled = filled.join(metric_df, list(join_keys), "left")
    metric_fields = [field for field in filled.schema if field.name not in grid.columns]
    filled_arrays = {
        field.name: coalesce(field.name, _default_array(field.name))
        for field in metric_fields
        if isinstance(field.dataType, ArrayType)
    }
    return filled.fillna(0, [field.name for field in metric_fields]).withColumns(
        filled_arrays
    )


def _default_array(column: str) -> Column:
    return expr(
        f"array_repeat(0L, {_ARRAY_LENGTHS[column]})"
        if column in _ARRAY_LENGTHS
        else "array()"
    )


def _single_row_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1)
