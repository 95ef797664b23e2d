from calendar import FRIDAY, SATURDAY
from datetime import date

import pytest

from viewtally.periods import DaySet, Period, Weeks
from viewtally.settings import REPORTING_SPAN

ANCHOR = date(2017, 6, 27)


def test_week_includes_anchor_and_month_excludes_it():
    assert Period.week(ANCHOR) == Period(date(2017, 6, 21), date(2017, 6, 28))
    assert Period.previous_week(ANCHOR) == Period(date(2017, 6, 14), date(2017, 6, 21))
    assert Period.month(ANCHOR) == Period(date(2017, 5, 28), ANCHOR)
    assert list(Period.day(ANCHOR)) == [ANCHOR]


def test_intersection_keeps_overlapping_days():
    assert Period() & REPORTING_SPAN == REPORTING_SPAN
    assert (Period.week(date(2017, 4, 2)) & REPORTING_SPAN).days == 2
    assert not Period.day(date(2017, 1, 1)).overlaps(REPORTING_SPAN)
    assert not Period.day(REPORTING_SPAN.end).overlaps(REPORTING_SPAN)


def test_rejects_reversed_ranges():
    with pytest.raises(ValueError):
        Period.through(ANCHOR, date(2017, 6, 26))
    with pytest.raises(ValueError):
        Weeks(ANCHOR, date(2017, 6, 26))


@pytest.mark.parametrize(
    ("weekday", "first", "last", "count"),
    [(FRIDAY, (4, 7), (9, 1), 22), (SATURDAY, (4, 1), (9, 2), 23)],
)
def test_weeks_end_within_the_period(weekday, first, last, count):
    weeks = Weeks.ending_in(REPORTING_SPAN, weekday)
    assert (weeks.first_end, weeks.last_end) == (date(2017, *first), date(2017, *last))
    assert len(weeks.ends.days) == count
    assert weeks.period.days == 7 * count


def test_day_set_excludes_gaps():
    day_set = DaySet(frozenset({date(2017, 4, 1), ANCHOR})).widened(before=1)
    assert len(day_set.days) == 4
    assert day_set.overlaps(Period.day(date(2017, 3, 31)))
    assert not day_set.overlaps(Period(date(2017, 4, 2), date(2017, 6, 26)))
