"""Channel concurrency and broadcast ratings, computed from view intervals.

Intervals are split into hourly buckets over the reporting span. This turns range joins into
equi-joins on (channel, hour) and reduces skew by spreading the largest channel over thousands of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from viewtally.functions.dates import MAX_DURATION_SECONDS, elapsed_units
from viewtally.operators.grids import fill_grid
from viewtally.periods import Period

# Microseconds in a second, a minute and an hour.
_SECOND = 1_000_000
_MINUTE = 60 * _SECOND
_HOUR = 60 * _MINUTE


def peak_concurrency(views: DataFrame, span: Period) -> DataFrame:
    """Compute peak viewers and viewer-minutes per channel and day, sampled at minute boundaries.

    The audience is a running sum of arrivals minus departures, over at most one row per minute.
    """
    running_window = (
        "OVER (PARTITION BY channel_id, day ORDER BY minute ROWS UNBOUNDED PRECEDING)"
    )
    peak_minute = "min_by(minute, (-audience, minute))"
    return (
        _audience_deltas(_presence_bitmasks(views, span), span)
        .withColumn("audience", expr(f"sum(change) {running_window}"))
        .groupBy("channel_id", "day")
        .agg(
            expr("max(audience) AS peak_viewers"),
            expr(
                f"CAST(day AS TIMESTAMP_NTZ) + {peak_minute} * INTERVAL 1 MINUTE AS peak_at"
            ),
            # Each interval contributes its end minute minus its start minute.
            expr("sum(-change * minute) AS viewer_minutes"),
        )
    )


def _presence_bitmasks(views: DataFrame, span: Period) -> DataFrame:
    """Build a bitmask per channel, hour and viewer, with a bit set for each minute boundary covered.

    Bitwise OR deduplicates overlapping views before the shuffle and without a sort.
    """
    minutes = _view_intervals(views, span).selectExpr(
        "channel_id",
        "user_id",
        f"(view_from + {_MINUTE - 1}) DIV {_MINUTE} AS first_minute",
        f"least((view_to - 1) DIV {_MINUTE}, {span.days * 1440 - 1}) AS last_minute",
    )
    end_bit = "shiftleft(2L, int(least(last_minute - clock_hour * 60, 59)))"
    start_bit = "shiftleft(1L, int(greatest(first_minute - clock_hour * 60, 0)))"
    return (
        minutes.filter("first_minute <= last_minute")
        .selectExpr(
            "*",
            "explode(sequence(first_minute DIV 60, last_minute DIV 60)) AS clock_hour",
        )
        .groupBy("channel_id", "clock_hour", "user_id")
        .agg(expr(f"bit_or({end_bit} - {start_bit}) AS present"))
    )


def _audience_deltas(presence: DataFrame, span: Period) -> DataFrame:
    """Compute the net audience change per channel, day and minute. Intervals close at midnight."""
    return (
        presence.withColumn("n", expr("explode(sequence(0, 60))"))
        .withColumn(
            "change", expr("getbit(present, n) - getbit(shiftleft(present, 1), n)")
        )
        .filter("change != 0")
        .groupBy(
            "channel_id",
            expr(f"DATE '{span.start}' + int(clock_hour DIV 24) AS day"),
            expr("clock_hour % 24 * 60 + n AS minute"),
        )
        .agg(expr("sum(change) AS change"))
        .filter("change != 0")
    )


def rate_broadcasts(views: DataFrame, guide: DataFrame, span: Period) -> DataFrame:
    """Compute audience metrics for each guide entry with a channel and a valid time slot.

    To avoid double counting, a view and an entry that share several hourly buckets match only in
    the one where their overlap begins. Duplicates on both sides are collapsed before the join.
    """
    entries = guide.filter("channel_id IS NOT NULL AND starts_at < ends_at").select(
        "entry_id",
        "channel_id",
        elapsed_units("starts_at", "1 MICROSECOND", span.start).alias("slot_from"),
        elapsed_units("ends_at", "1 MICROSECOND", span.start).alias("slot_to"),
    )

    def hour_bucket(time_expr: str) -> str:
        # Clamp times outside the span to one bucket at each end to bound the buckets per interval.
        return f"least(greatest(({time_expr}) DIV {_HOUR}, 0), {span.days * 24})"

    def explode_hours(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        hours = f"explode(sequence({hour_bucket(start_col)}, {hour_bucket(end_col + ' - 1')}))"
        return df.withColumn("clock_hour", expr(hours))

    guide_start = entries.select(F.min("slot_from")).scalar()
    intervals = (
        _view_intervals(views, span)
        .filter(col("view_to") > guide_start)
        .groupBy("channel_id", "user_id", "view_from", "view_to")
        .agg(expr("count(*) AS copies"))
    )
    slot_key = ["channel_id", "slot_from", "slot_to"]
    slots = explode_hours(entries.select(*slot_key).distinct(), "slot_from", "slot_to")
    overlap_start = "greatest(view_from, slot_from)"
    overlap_end = "least(view_to, slot_to)"
    ratings = (
        explode_hours(intervals, "view_from", "view_to")
        .join(slots, ["channel_id", "clock_hour"])
        .filter(
            f"{overlap_start} < {overlap_end} AND clock_hour = {hour_bucket(overlap_start)}"
        )
        .groupBy(*slot_key)
        .agg(
            expr("count(DISTINCT user_id) AS viewers"),
            expr(
                f"sum(({overlap_end} - {overlap_start}) / {_SECOND} * copies) AS watched_seconds"
            ),
        )
    )
    average = expr(
        f"watched_seconds / ((slot_to - slot_from) / {_SECOND}) AS average_audience"
    )
    rated = fill_grid(entries, slot_key, ratings)
    return rated.select("entry_id", "channel_id", "viewers", "watched_seconds", average)


def _view_intervals(views: DataFrame, span: Period) -> DataFrame:
    """Convert channel views to ``[view_from, view_to)`` in microseconds since the span's start."""
    duration_micros = f"least(duration, {MAX_DURATION_SECONDS}) * {_SECOND}"
    return (
        views.filter("channel_id IS NOT NULL AND user_id IS NOT NULL AND duration > 0")
        .withColumn(
            "view_from", elapsed_units("first_event", "1 MICROSECOND", span.start)
        )
        .selectExpr(
            "channel_id",
            "user_id",
            "view_from",
            f"view_from + {duration_micros} AS view_to",
        )
    )
