"""Churn and retention metrics. Hibernation means a viewer has no views for a whole period.

Views are first aggregated to one row per viewer and period, so downstream windows and joins process
at most one row per viewer and week, even for very active viewers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr

from viewtally.functions.dates import week_end
from viewtally.functions.measures import ratio
from viewtally.operators.grids import fill_grid, week_grid
from viewtally.operators.tags import unpivot_tags
from viewtally.periods import Period, Weeks

_WEEKS_PER_MASK = 63


def viewer_activity_flags(
    views: DataFrame, current: Period, previous: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Flag activity in each period, per group and viewer active in at least one of them."""
    in_current = current.contains("day")
    in_previous = previous.contains("day")
    return (
        views.filter("user_id IS NOT NULL")
        .filter(in_current | in_previous)
        .groupBy(*by, "user_id")
        .agg(
            bool_or(in_current).alias("in_current"),
            bool_or(in_previous).alias("in_previous"),
        )
    )


def hibernation(
    views: DataFrame, current: Period, previous: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's share of previous-period viewers who are inactive in the current one."""
    return (
        viewer_activity_flags(views, current, previous, by)
        .groupBy(*by)
        .agg(
            expr("count_if(in_previous) AS previous_viewers"),
            expr("count_if(NOT in_current) AS lapsed"),
        )
        .withColumn("hibernation", ratio("lapsed", "previous_viewers"))
    )


def segment_churn(
    views: DataFrame, dimensions: Sequence[str], weeks: Weeks
) -> DataFrame:
    """Compute weekly churn for each value of ``dimensions``, starting at the second of ``weeks``.

    Of a segment's viewers in the previous week, ``lapsed`` did not return to the segment and
    ``left_service`` had no views at all. A viewer's active weeks in a segment are encoded as a
    bitmask, so they fit in one row and can be compared without a sort.
    """
    num_weeks = (weeks.last_end - weeks.first_end).days // 7 + 1
    # Bit n + 1 represents week n of a block, and bit 0 the last week of the previous block.
    blocks = f"explode(sequence(week DIV {_WEEKS_PER_MASK}, (week + 1) DIV {_WEEKS_PER_MASK}))"
    with_week_bits = (
        views.filter("user_id IS NOT NULL")
        .withColumn("week", expr(f"datediff(week_end, DATE '{weeks.first_end}') DIV 7"))
        .withColumn("block", expr(blocks))
        .withColumn(
            "bit", expr(f"shiftleft(1L, int(week + 1 - block * {_WEEKS_PER_MASK}))")
        )
    )
    mask_key = ["user_id", "block"]
    service_masks = with_week_bits.groupBy(*mask_key).agg(
        expr("bit_or(bit) AS in_service")
    )
    segment_masks = (
        unpivot_tags(with_week_bits, dimensions, keep=[*mask_key, "bit"])
        .groupBy(*mask_key, expr("tag AS dimension"), expr("tag_value AS segment"))
        .agg(expr("bit_or(bit) AS in_segment"))
    )
    report_week = (
        f"DATE '{weeks.first_end}' + 7 * int(block * {_WEEKS_PER_MASK} + n) AS week_end"
    )
    return (
        segment_masks.join(service_masks, mask_key)
        .withColumn(
            "n", expr(f"explode(sequence(0, {min(num_weeks, _WEEKS_PER_MASK) - 1}))")
        )
        .filter("getbit(in_segment, n) = 1")
        .groupBy(expr(report_week), "dimension", "segment")
        .agg(
            expr("count(*) AS previous_viewers"),
            expr("count_if(getbit(in_segment, n + 1) = 0) AS lapsed"),
            expr("count_if(getbit(in_service, n + 1) = 0) AS left_service"),
        )
        .filter(f"week_end <= DATE '{weeks.last_end}'")
        .withColumn("hibernation", ratio("lapsed", "previous_viewers"))
    )


def lifecycle_counts(views: DataFrame, weeks: Weeks) -> DataFrame:
    """Count first-time, retained, returned and lapsed viewers per week."""
    user_window = "OVER (PARTITION BY user_id ORDER BY week_end)"
    transitions = (
        _viewer_weeks(views)
        .selectExpr(
            "week_end",
            f"datediff(week_end, lag(week_end) {user_window}) AS since",
            f"datediff(lead(week_end) {user_window}, week_end) AS until",
        )
        .selectExpr("""stack(2,
                week_end,
                CASE WHEN since = 7 THEN 'retained' WHEN since > 7 THEN 'returned'
                     ELSE 'first_time' END,
                date_add(week_end, 7),
                if(until = 7, NULL, 'lapsed')
            ) AS (week_end, state)""")
    )
    states = ("first_time", "retained", "returned", "lapsed")
    counts = transitions.groupBy("week_end").agg(
        expr("count_if(state != 'lapsed') AS active"),
        *(expr(f"count_if(state = '{state}') AS {state}") for state in states),
    )
    return fill_grid(week_grid(views.sparkSession, weeks), ["week_end"], counts)


def retention(views: DataFrame, users: DataFrame, weeks: Weeks) -> DataFrame:
    """Compute weekly retention for the cohort of subscribers who joined in each of ``weeks``."""
    cohort_members = users.filter(weeks.period.contains("first_activity")).select(
        "user_id", week_end("first_activity", weeks.weekday).alias("cohort_week")
    )
    offsets = (
        f"explode(sequence(0, int(datediff(DATE '{weeks.last_end}', cohort_week) / 7)))"
    )
    grid = (
        cohort_members.groupBy("cohort_week")
        .agg(expr("count(*) AS cohort_size"))
        .withColumn("week_offset", expr(offsets))
    )
    active = (
        _viewer_weeks(views)
        .join(cohort_members, "user_id")
        .groupBy(
            "cohort_week",
            expr("int(datediff(week_end, cohort_week) / 7) AS week_offset"),
        )
        .agg(expr("count(*) AS active"))
    )
    filled = fill_grid(grid, ["cohort_week", "week_offset"], active)
    return filled.withColumn("retention", ratio("active", "cohort_size"))


def _viewer_weeks(views: DataFrame) -> DataFrame:
    return views.select("user_id", "week_end").filter("user_id IS NOT NULL").distinct()
