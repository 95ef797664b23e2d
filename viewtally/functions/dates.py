"""Date and time column expressions.

A view is attributed entirely to the hour and day in which it starts. Timestamps have no time
zone, and none of these expressions depends on the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date, trunc

from viewtally.periods import Period, Weeks

HOURS = tuple(str(hour) for hour in range(24))
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Exceeds the supported date range, but stops corrupt durations from overflowing as microseconds.
MAX_DURATION_SECONDS = 10**12


def start_day() -> Column:
    return to_date("first_event")


def start_hour() -> Column:
    return F.hour("first_event")


def start_month() -> Column:
    """Return the first day of the month in which a view starts."""
    return trunc(start_day(), "month")


def month_label(column: str = "month") -> Column:
    """Format a date as ``yyyy-MM``, or ``none`` if null. Slow, so apply it after aggregation."""
    return expr(f"coalesce(date_format(`{column}`, 'yyyy-MM'), 'none')")


def week_end(column: str, weekday: int) -> Column:
    """Return the first ``weekday`` (0 is Monday) on or after a date or timestamp."""
    return expr(
        f"next_day(date_sub(CAST(`{column}` AS DATE), 1), '{WEEKDAYS[weekday]}')"
    )


def explode_days(period: Period) -> Column:
    """Explode each row into one row per day in the period."""
    days_expr = f"sequence(DATE '{period.start}', DATE '{period.last_day}')"
    return expr(f"explode(slice({days_expr}, 1, {period.days}))")


def explode_week_ends(weeks: Weeks) -> Column:
    """Explode each row into one row per week-ending date."""
    bounds = f"DATE '{weeks.first_end}', DATE '{weeks.last_end}'"
    return expr(f"explode(sequence({bounds}, INTERVAL 7 DAYS))")


def elapsed_units(column: str, unit: str, since: date = date(1900, 1, 1)) -> Column:
    """Count whole intervals, such as ``30 MINUTES``, from the start of ``since`` to a timestamp."""
    return expr(f"(`{column}` - TIMESTAMP_NTZ '{since}') DIV INTERVAL {unit}")


def view_end() -> Column:
    """Return a view's end timestamp, capped at ``date.max``.

    A null or negative duration is treated as zero.
    """
    duration_expr = (
        f"least(greatest(duration, 0), {MAX_DURATION_SECONDS}) * INTERVAL 1 SECOND"
    )
    return expr(f"least(first_event + {duration_expr}, TIMESTAMP_NTZ '{date.max}')")
