"""Default job settings. Each job accepts the settings it uses as arguments."""

from __future__ import annotations

from calendar import FRIDAY, SATURDAY
from dataclasses import dataclass
from datetime import date

from viewtally.periods import Period, Weeks

# Views that start outside this range come from devices with incorrect clocks and are not reported.
REPORTING_SPAN = Period(date(2017, 4, 1), date(2017, 9, 7))

# The last day of the week, unless overridden by a profile.
WEEK_ENDS_ON = FRIDAY

# Delivery modes, as they appear in the action_type column.
LIVE = "live"
ON_DEMAND = ("vod", "svod", "tvod")

# Basic package tiers, from lowest to highest.
TIERS = ("T1", "T2", "T3")

# The target series of the lead-in and lead-out audience reports.
HIT_SERIES = "Crowns of Ulvermere"


@dataclass(frozen=True)
class Profile:
    """Settings for a group of reports, whose tables are stored in the ``name`` directory."""

    name: str
    anchor: date
    week_ends_on: int
    genres: tuple[str, ...]

    def has_weeks(self, span: Period) -> bool:
        """Return whether any week ends within the span."""
        return any(day.weekday() == self.week_ends_on for day in span)

    def weeks(
        self, span: Period, first_end: date | None, last_end: date | None
    ) -> Weeks:
        """Return the weeks between two week-end dates, by default the span's first and last."""
        first_end = first_end or Weeks.ending_in(span, self.week_ends_on).first_end
        return Weeks(first_end, last_end or span.last_day)


TITLE_PROFILE = Profile(
    name="title",
    anchor=date(2017, 8, 30),
    week_ends_on=FRIDAY,
    genres=("drama", "comedy", "kids"),
)

CHANNEL_PROFILE = Profile(
    name="channel",
    anchor=date(2017, 6, 27),
    week_ends_on=SATURDAY,
    genres=("kids", "drama", "comedy", "crime", "football"),
)
