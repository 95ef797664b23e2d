"""Forecast next week's daily views for every tracked channel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, weekday

from viewtally.functions.dates import explode_days
from viewtally.operators.grids import fill_grid
from viewtally.operators.rankings import count_views
from viewtally.periods import Period
from viewtally.settings import REPORTING_SPAN
from viewtally.sources.inputs import Inputs

# Daily views at which a channel's own weekday pattern and the pooled pattern have equal weight.
_MIN_RELIABLE_VIEWS = 2000


def channel_views_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2017, 8, 31),
    history_weeks: int = 4,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Forecast each tracked channel's views for the seven days from ``first_day``.

    A small channel's weekday pattern is mostly noise, so its forecast is shrunk toward a pooled
    estimate: its recent share of the median total views for that weekday. The larger the channel,
    the more weight its own weekday median gets. Medians are robust to outages and spikes.
    """
    inputs = Inputs(spark, data_dir, span)
    forecast_week = Period.day(first_day).widened(after=6)
    period = forecast_week.widened(before=7 * history_weeks)
    key_cols = ["channel_id", "day"]
    grid = inputs.tracked_channels().withColumn("day", explode_days(period))
    daily_views = fill_grid(
        grid, key_cols, count_views(inputs.views(period), *key_cols)
    )
    daily_views = daily_views.withColumn("weekday", weekday("day"))
    forecasts = _weekday_forecasts(daily_views.filter(~forecast_week.contains("day")))
    return (
        daily_views.filter(forecast_week.contains("day"))
        .join(forecasts, ["channel_id", "weekday"])
        .selectExpr(*key_cols, "forecast_views", "views AS actual_views")
    )


def _weekday_forecasts(history: DataFrame) -> DataFrame:
    weekday_shares = (
        history.groupBy("weekday", "day")
        .agg(expr("sum(views) AS views"))
        .groupBy("weekday")
        .agg(expr("median(views) AS usual"), expr("sum(views) AS views"))
        .selectExpr(
            "weekday", "coalesce(try_divide(usual, sum(views) OVER ()), 0) AS part"
        )
    )
    channel_weight = f"pooled / (pooled + {_MIN_RELIABLE_VIEWS})"
    return (
        history.groupBy("channel_id", "weekday")
        .agg(expr("median(views) AS own"), expr("sum(views) AS views"))
        .join(broadcast(weekday_shares), "weekday")
        .withColumn("pooled", expr("part * sum(views) OVER (PARTITION BY channel_id)"))
        .selectExpr(
            "channel_id",
            "weekday",
            f"pooled + {channel_weight} * (own - pooled) AS forecast_views",
        )
    )
