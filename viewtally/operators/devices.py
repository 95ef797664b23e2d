"""Concurrent device usage per account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from viewtally.functions.dates import elapsed_units
from viewtally.operators.gathering import partial_aggregate
from viewtally.operators.skew import shuffle_partition_count
from viewtally.periods import Period

# Microseconds in a second and in an hour.
_SECOND = 1_000_000
_HOUR = 3600 * _SECOND


def device_concurrency(
    views: DataFrame, span: Period, num_partitions: int | None = None
) -> DataFrame:
    """Compute each user's peak concurrent devices, when that peak first occurred, and active time.

    ``active_seconds`` is the time with at least one active device and ``shared_seconds`` with at
    least two. Views are split at hour boundaries and repartitioned by user and day, so even a
    high-volume account, such as a venue, is spread over many of the ``num_partitions`` partitions.
    """
    hour_partition = "PARTITION BY user_id, clock_day, clock_hour"
    active_views = f"sum(change) OVER ({hour_partition}, device ORDER BY instant ROWS UNBOUNDED PRECEDING)"
    peak_at = "min_by(instant, (-devices, instant)) * INTERVAL 1 MICROSECOND"
    return (
        _start_end_events(views, span, num_partitions or shuffle_partition_count(views))
        # A device's on/off transitions at the same timestamp have the same sum in any order.
        .withColumn(
            "switch", expr(f"int({active_views} > 0) - int({active_views} > change)")
        )
        .selectExpr(
            "user_id",
            "instant",
            f"int(sum(switch) OVER ({hour_partition} ORDER BY instant)) AS devices",
            f"lead(instant) OVER ({hour_partition} ORDER BY instant) - instant AS lasts",
        )
        .groupBy("user_id")
        .agg(
            expr("max(devices) AS peak_devices"),
            expr(f"TIMESTAMP_NTZ '{span.start}' + {peak_at} AS peak_at"),
            expr(f"sum(if(devices > 0, lasts, 0)) / {_SECOND} AS active_seconds"),
            expr(f"sum(if(devices > 1, lasts, 0)) / {_SECOND} AS shared_seconds"),
        )
    )


def _start_end_events(views: DataFrame, span: Period, num_partitions: int) -> DataFrame:
    """Split views by hour and emit start (1) and end (-1) events per user and device, in microseconds."""
    span_seconds = span.days * 86_400
    view_end = f"least(starts + least(duration, {span_seconds}) * {_SECOND}, {span_seconds * _SECOND})"
    hour_start = f"clock_hour * {_HOUR}"
    hour_end = f"(clock_hour + 1) * {_HOUR}"
    hours = f"explode(sequence(starts DIV {_HOUR}, (ends - 1) DIV {_HOUR}))"
    boundary_events = (
        f"stack(2, greatest(starts, {hour_start}), 1, least(ends, {hour_end}), -1)"
    )
    valid_views = views.dropna(subset=["user_id", "device"]).filter("duration > 0")
    return (
        partial_aggregate(valid_views, ["user_id", "device", "first_event", "duration"])
        .withColumn("starts", elapsed_units("first_event", "1 MICROSECOND", span.start))
        .withColumn("ends", expr(view_end))
        .selectExpr("*", f"{hours} AS clock_hour")
        .withColumn("clock_day", expr("clock_hour DIV 24"))
        .repartition(num_partitions, "user_id", "clock_day")
        .selectExpr("*", f"{boundary_events} AS (instant, change)")
    )
