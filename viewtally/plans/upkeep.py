"""Incremental report maintenance: late-arriving views and resumable backfills.

Each routine has a single-run entry point for scheduling, and a job that replays historical data
through it in two runs. Every row records the run that wrote it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viewtally.functions.dates import week_end
from viewtally.operators.kpis import audience_kpis, sum_additive_counts
from viewtally.operators.reach import TrailingWindow, trailing_reach
from viewtally.periods import DaySet, Period
from viewtally.plans.daily import report_days
from viewtally.settings import CHANNEL_PROFILE, REPORTING_SPAN
from viewtally.sources.inputs import Inputs
from viewtally.sources.tables import StoredTable, TableSpec
from viewtally.workspace import output_folder

CHANNEL_DAYS = TableSpec(
    "channel/channel_by_day", key=["day", "channel_id"], dated_by="day"
)
PUBLISHED_WEEKS = TableSpec(
    "channel/published_weeks", key=["week_end", "channel_id"], dated_by="week_end"
)
DAILY_REACH = TableSpec("daily_reach", key=["day"], dated_by="day")


def absorb_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    delivered: Period = Period(),
    run: int = 1,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Recompute the daily channel report for the event dates of views loaded in ``delivered``.

    Affected days are recomputed from all views loaded before ``delivered`` ends; other days are
    neither read nor modified.
    """
    inputs = Inputs(spark, data_dir, span)
    key = CHANNEL_DAYS.key
    affected_days = DaySet.of(inputs.views().filter(delivered.contains("load_date")))
    views = inputs.views(affected_days).filter(
        Period(end=delivered.end).contains("load_date")
    )
    report = audience_kpis(views.filter("channel_id IS NOT NULL"), key).selectExpr(
        *key, "started_views", "viewers", "total_seconds", f"{run} AS written_by"
    )
    return CHANNEL_DAYS.at(spark, out_dir).replace(affected_days, report).read()


def late_views_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = date(2017, 6, 30),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Write the daily channel report as of ``cutoff``, then update it with views loaded later."""
    out_dir = output_folder(spark, out_dir)
    split = Period.day(cutoff).end
    absorb_deliveries(
        spark, data_dir, out_dir, delivered=Period(end=split), run=1, span=span
    )
    return absorb_deliveries(
        spark, data_dir, out_dir, delivered=Period(split), run=2, span=span
    )


def publish_new_weeks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    delivered: Period = Period(),
    run: int = 1,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Insert unpublished weekly channel metrics; published rows are never updated."""
    key = PUBLISHED_WEEKS.key
    views = (
        Inputs(spark, data_dir, span)
        .views()
        .filter(delivered.contains("load_date"))
        .filter("channel_id IS NOT NULL")
        .withColumn("week_end", week_end("day", CHANNEL_PROFILE.week_ends_on))
    )
    report = audience_kpis(views, key).selectExpr(
        *key, "started_views", "viewers", f"{run} AS written_by"
    )
    return PUBLISHED_WEEKS.at(spark, out_dir).insert_new(report).read()


def weekly_insert_keeps_old(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = date(2017, 7, 1),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Publish weekly channel metrics as of ``cutoff``, then insert only the new weeks."""
    out_dir = output_folder(spark, out_dir)
    split = Period.day(cutoff).end
    publish_new_weeks(
        spark, data_dir, out_dir, delivered=Period(end=split), run=1, span=span
    )
    return publish_new_weeks(spark, data_dir, out_dir, run=2, span=span)


def backfill_daily_reach(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    stop_after: date = date.max,
    days_per_step: int = 42,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Backfill daily and weekly reach for the missing days in a date range.

    Days are written in batches of ``days_per_step``, each committed atomically. The table thus
    serves as its own checkpoint, and an interruption loses at most one batch.
    """
    inputs = Inputs(spark, data_dir, span)
    days = report_days(span, first_day, last_day)
    table = DAILY_REACH.at(spark, out_dir)
    completed_days = _attempts_by_day(table)
    attempt = max(completed_days.values(), default=0) + 1
    missing_days = [
        day for day in days if day not in completed_days and day <= stop_after
    ]
    windows = {
        "daily_active_users": TrailingWindow(1),
        "weekly_active_users": TrailingWindow(7),
    }
    for offset in range(0, len(missing_days), days_per_step):
        batch = DaySet(frozenset(missing_days[offset : offset + days_per_step]))
        viewer_days = sum_additive_counts(
            inputs.views(batch.widened(before=6)), ["day", "user_id"]
        )
        reach = trailing_reach(viewer_days, batch.bounds, windows)
        batch_df = reach.filter(batch.contains("day")).select(
            "day", "started_views", *windows
        )
        table.append(batch_df.withColumn("attempt", lit(attempt)))
    return table.read(days)


def backfill_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stop_after: date = date(2017, 6, 15),
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Backfill daily reach up to ``stop_after``, then resume the backfill in a second attempt."""
    out_dir = output_folder(spark, out_dir)
    backfill_daily_reach(spark, data_dir, out_dir, stop_after=stop_after, span=span)
    return backfill_daily_reach(spark, data_dir, out_dir, span=span)


def _attempts_by_day(table: StoredTable) -> dict[date, int]:
    """Map each completed day to the attempt that wrote it. The table has one row per day."""
    return (
        dict(table.read().select("day", "attempt").collect()) if table.exists() else {}
    )
