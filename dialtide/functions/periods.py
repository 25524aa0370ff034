"""Reporting periods of whole local days.

The UTC offset is applied to the bounds, never to the column, so that predicates can be pushed down
to the file scan or the source database.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column

from dialtide.functions.clock import EPOCH, MICROSECOND, SECOND, timestamp_literal
from dialtide.functions.numbers import as_column
from dialtide.settings import UTC_OFFSET


def local_midnight_to_utc(day: date, offset: timedelta = UTC_OFFSET) -> datetime:
    """Return the start of a local day as a naive UTC ``datetime``."""
    return datetime.combine(day, time()) - offset


def midnight(day: date, offset: timedelta = UTC_OFFSET) -> Column:
    """Return the start of a local day as a UTC timestamp literal."""
    return timestamp_literal(local_midnight_to_utc(day, offset))


def epoch_midnight(day: date, offset: timedelta = UTC_OFFSET) -> int:
    """Return the start of a local day in epoch seconds."""
    return (local_midnight_to_utc(day, offset) - EPOCH) // SECOND


@dataclass(frozen=True)
class Period:
    """A time range from 00:00 local time on ``start`` to 00:00 local time on ``end``.

    The upper bound is inclusive when ``closed`` is set, as in the ticket and cost reports. A period
    without an ``end`` has no upper bound. Local time is ``offset`` ahead of UTC.
    """

    start: date
    end: date | None = None
    closed: bool = False
    offset: timedelta = UTC_OFFSET

    def contains(self, timestamp: Column | str) -> Column:
        """Check whether a UTC timestamp falls within the period."""
        return self._between(as_column(timestamp), midnight)

    def contains_epoch(self, seconds: Column | str) -> Column:
        """Check whether a time in epoch seconds falls within the period."""
        return self._between(as_column(seconds), epoch_midnight)

    def touches_day(self, day: Column | str) -> Column:
        """Check whether the period overlaps a home-market local date, such as a partition date."""
        offset_diff = self.offset - UTC_OFFSET
        start_filter = (
            as_column(day) >= local_midnight_to_utc(self.start, offset_diff).date()
        )
        if self.end is None:
            return start_filter
        end = local_midnight_to_utc(self.end, offset_diff)
        return start_filter & (
            as_column(day) <= (end if self.closed else end - MICROSECOND).date()
        )

    def _between(
        self, value: Column, to_bound: Callable[[date, timedelta], Column | int]
    ) -> Column:
        start_filter = value >= to_bound(self.start, self.offset)
        if self.end is None:
            return start_filter
        end = to_bound(self.end, self.offset)
        return start_filter & (value <= end if self.closed else value < end)


def trailing_days(
    as_of: date, days: int, closed: bool = False, offset: timedelta = UTC_OFFSET
) -> Period:
    """Return the period covering the last ``days`` full days before ``as_of``."""
    return Period(as_of - timedelta(days=days), as_of, closed, offset)


def trailing_weeks(as_of: date, weeks: int, offset: timedelta = UTC_OFFSET) -> Period:
    """Return the last ``weeks`` full weeks, Monday to Sunday, before the week of ``as_of``."""
    monday = as_of - timedelta(days=as_of.weekday())
    return Period(monday - timedelta(weeks=weeks), monday, offset=offset)
