"""Time arithmetic on timezone-naive timestamps (``timestamp_ntz``).

Timestamps are stored in UTC, and local time is a fixed offset from UTC. These functions avoid
Spark's timezone-aware timestamp type, so results do not depend on the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, trunc

from dialtide.functions.numbers import as_column, floor_div
from dialtide.settings import UTC_OFFSET

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def timestamp_literal(moment: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal with no time zone conversion."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(moment: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function(
        "div", as_column(moment) - timestamp_literal(EPOCH), lit(MICROSECOND)
    )


def to_epoch(moment: Column | str) -> Column:
    """Convert a timestamp to the nearest epoch second, rounding half seconds up."""
    return floor_div(epoch_micros(moment) + to_micros(SECOND) // 2, to_micros(SECOND))


def from_epoch(count: Column | str, unit: timedelta = SECOND) -> Column:
    """Return the timestamp ``count`` units after the Unix epoch."""
    return timestamp_literal(EPOCH) + lit(unit) * as_column(count)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, rounding each to a whole second first."""
    return to_epoch(end) - to_epoch(start)


def time_bucket_index(moment: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket that contains ``moment``."""
    return floor_div(epoch_micros(moment), to_micros(bucket_size))


def time_bucket(moment: Column | str, bucket_size: timedelta) -> Column:
    """Floor ``moment`` to a multiple of ``bucket_size``."""
    return from_epoch(time_bucket_index(moment, bucket_size), bucket_size)


def to_local(moment: Column | str, offset: timedelta = UTC_OFFSET) -> Column:
    """Convert a UTC timestamp to local time."""
    return as_column(moment) + lit(offset)


def local_hour(moment: Column | str, offset: timedelta = UTC_OFFSET) -> Column:
    """Convert a UTC timestamp to local time and truncate it to the hour."""
    return time_bucket(to_local(moment, offset), HOUR)


def local_day(moment: Column | str, offset: timedelta = UTC_OFFSET) -> Column:
    """Return the local date of a UTC timestamp."""
    return to_local(moment, offset).cast("date")


def local_week(moment: Column | str, offset: timedelta = UTC_OFFSET) -> Column:
    """Return the Monday of the local week that contains a UTC timestamp."""
    return trunc(local_day(moment, offset), "week")


def local_month(moment: Column | str, offset: timedelta = UTC_OFFSET) -> Column:
    """Return the first day of the local month that contains a UTC timestamp."""
    return trunc(local_day(moment, offset), "month")
