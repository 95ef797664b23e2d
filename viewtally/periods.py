"""Ranges and sets of calendar days."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, to_date


@dataclass(frozen=True)
class Period:
    """A half-open date range ``[start, end)``. Omitting a bound leaves that side unbounded."""

    start: date = date.min
    end: date = date.max

    @classmethod
    def through(cls, first_day: date, last_day: date) -> Period:
        """Return the period from ``first_day`` to ``last_day``, inclusive."""
        if last_day < first_day:
            raise ValueError(
                f"the last day, {last_day}, is before the first, {first_day}"
            )
        return cls(first_day, last_day + timedelta(days=1))

    @classmethod
    def day(cls, anchor: date) -> Period:
        """Return the period containing only the anchor day."""
        return cls.through(anchor, anchor)

    @classmethod
    def week(cls, anchor: date) -> Period:
        """Return the seven days ending on the anchor day, inclusive."""
        return cls.through(anchor - timedelta(days=6), anchor)

    @classmethod
    def previous_week(cls, anchor: date) -> Period:
        """Return the seven days before the anchor's trailing week."""
        return cls.week(anchor - timedelta(days=7))

    @classmethod
    def month(cls, anchor: date) -> Period:
        """Return the 30 days before the anchor. Unlike ``week``, this excludes the anchor day."""
        return cls(anchor - timedelta(days=30), anchor)

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    @property
    def days(self) -> int:
        return max((self.end - self.start).days, 0)

    def widened(self, before: int = 0, after: int = 0) -> Period:
        """Return this period extended by the given number of days on each side."""
        return Period(
            self.start - timedelta(days=before), self.end + timedelta(days=after)
        )

    def __str__(self) -> str:
        return "..".join(
            "" if day in (date.min, date.max) else str(day) for day in astuple(self)
        )

    def __iter__(self) -> Iterator[date]:
        return (self.start + timedelta(days=offset) for offset in range(self.days))

    def __and__(self, other: Period) -> Period:
        return Period(max(self.start, other.start), min(self.end, other.end))

    def overlaps(self, other: Period) -> bool:
        return (self & other).days > 0

    def contains(self, column: str) -> Column:
        """Build a predicate testing whether a date or timestamp column falls in the period.

        Nulls never match. The column is compared directly to literals to allow predicate pushdown.
        """
        predicates = []
        if self.start > date.min:
            predicates.append(f"`{column}` >= DATE '{self.start}'")
        if self.end < date.max:
            predicates.append(f"`{column}` < DATE '{self.end}'")
        return expr(" AND ".join(predicates) or f"`{column}` IS NOT NULL")


@dataclass(frozen=True)
class DaySet:
    """A set of days that need not be contiguous, such as those affected by late-arriving data."""

    days: frozenset[date]

    @classmethod
    def of(cls, df: DataFrame, column: str = "day") -> DaySet:
        """Collect the distinct days of a date or timestamp column, fetching one row per day."""
        day_rows = df.select(to_date(column)).distinct().collect()
        return cls(frozenset(day for (day,) in day_rows if day is not None))

    def __bool__(self) -> bool:
        return bool(self.days)

    @property
    def bounds(self) -> Period:
        return Period.through(min(self.days), max(self.days))

    def widened(self, before: int = 0, after: int = 0) -> DaySet:
        """Return this set extended by the given number of days before and after each day."""
        offsets = [timedelta(days=offset) for offset in range(-before, after + 1)]
        return DaySet(
            frozenset(day + offset for day in self.days for offset in offsets)
        )

    def overlaps(self, other: Period) -> bool:
        return any(other.start <= day < other.end for day in self.days)

    def contains(self, column: str) -> Column:
        """Build a predicate testing whether a date or timestamp column falls on one of the days."""
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted(self.days))
        return expr(
            f"CAST(`{column}` AS DATE) IN ({date_literals})"
            if date_literals
            else "false"
        )


@dataclass(frozen=True)
class Weeks:
    """Consecutive weeks, ending on ``first_end`` and on every seventh day up to ``until``."""

    first_end: date
    until: date

    def __post_init__(self) -> None:
        if self.until < self.first_end:
            raise ValueError(f"no week ends between {self.first_end} and {self.until}")

    @classmethod
    def ending_in(cls, period: Period, weekday: int) -> Weeks:
        """Return the weeks that end on ``weekday`` (0 is Monday) within the period."""
        offset = timedelta(days=(weekday - period.start.weekday()) % 7)
        return cls(period.start + offset, period.last_day)

    @property
    def weekday(self) -> int:
        return self.first_end.weekday()

    @property
    def last_end(self) -> date:
        return self.until - timedelta(days=(self.until - self.first_end).days % 7)

    @property
    def ends(self) -> DaySet:
        """The last day of every week."""
        offsets = range(0, (self.until - self.first_end).days + 1, 7)
        return DaySet(
            frozenset(self.first_end + timedelta(days=offset) for offset in offsets)
        )

    @property
    def period(self) -> Period:
        """The date range covered by the weeks."""
        return Period.through(self.first_end - timedelta(days=6), self.last_end)
