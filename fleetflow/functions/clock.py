"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

A *period* is an hour encoded as the integer yyyyMMddHH. Periods sort chronologically but are not
consecutive, so they can be compared but must not be incremented.

``date_trunc`` and ``timestampdiff`` are avoided on purpose: they convert through the session time
zone and shift timestamps around daylight-saving transitions.
"""

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetflow.functions.columns import ColumnOrName, as_column, integer_divide

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time())


def shift_clamped(dt: datetime, delta: timedelta) -> datetime:
    """Return ``dt + delta``, clamped between ``datetime.min`` and ``datetime.max``."""
    return dt + min(max(delta, datetime.min - dt), datetime.max - dt)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour.

    Uses a tumbling window, which is plain arithmetic and several times cheaper than calendar
    functions. It drops rows with a null timestamp, and each ``select`` or ``groupBy`` can truncate
    only one column.
    """
    return _mark_non_nullable(
        F.window(ts, "1 hour")["start"], timestamp_ntz_literal(datetime.min)
    )


def epoch_hour(ts: ColumnOrName) -> Column:
    """Return hours since the Unix epoch, so consecutive hours map to consecutive integers."""
    return F.unix_date(F.to_date(ts)).cast("long") * HOURS_PER_DAY + F.hour(ts)


def to_period(ts: ColumnOrName) -> Column:
    """Convert a non-null timestamp to a yyyyMMddHH period."""
    period = to_year_month(ts).cast("long") * 10_000 + F.day(ts) * 100 + F.hour(ts)
    return _mark_non_nullable(period, F.lit(0))


def to_year_month(ts: ColumnOrName) -> Column:
    """Convert a timestamp to a yyyyMM integer."""
    return F.year(ts) * 100 + F.month(ts)


def iso_weekday(ts: ColumnOrName) -> Column:
    """Return the ISO day of the week (Monday is 1, Sunday is 7)."""
    return F.weekday(ts) + 1


def calendar_fields(ts: ColumnOrName) -> list[Column]:
    """Extract ``year``, ``month``, ``day`` and ``hour`` columns from a timestamp."""
    return [
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.day(ts).alias("day"),
        F.hour(ts).alias("hour"),
    ]


def is_valid_hour(*fields: ColumnOrName) -> Column:
    """Check whether year, month, day and hour form a valid hour in years 1 to 9999. Never null.

    Avoids Spark's ``try_`` functions, which catch an exception per invalid row and are very slow.
    """
    year, month, day, hour = map(as_column, fields)
    in_range = year.between(1, 9999) & month.between(1, 12) & hour.between(0, 23)
    days_in_month = F.day(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(in_range, day.between(1, days_in_month)).eqNullSafe(True)


def is_valid_period(period: ColumnOrName) -> Column:
    """Check whether an integer is a valid yyyyMMddHH period. Never null."""
    month, day, hour = (
        integer_divide(period, divisor) % 100 for divisor in (10_000, 100, 1)
    )
    return is_valid_hour(integer_divide(period, 1_000_000), month, day, hour)


def hour_from_fields(year: str, month: str, day: str, hour: str) -> Column:
    """Build an hourly timestamp from four columns. Filter by :func:`is_valid_hour` first."""
    return F.try_make_timestamp_ntz(year, month, day, hour, F.lit(0), F.lit(0))


def add_minutes(ts: ColumnOrName, minutes: ColumnOrName) -> Column:
    return F.timestamp_add("MINUTE", minutes, ts)


def add_hours(ts: ColumnOrName, hours: ColumnOrName) -> Column:
    return F.timestamp_add("HOUR", hours, ts)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole seconds from ``start`` to ``end``, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("long")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional minutes from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double") / 60


@dataclass(frozen=True)
class TimeWindow:
    """A wall-clock time interval with inclusive bounds."""

    start: datetime
    end: datetime

    @classmethod
    def of_days(cls, first_day: date, days: int) -> Self:
        """Create a window covering ``days`` full days from ``first_day``."""
        return cls.of_hours(start_of_day(first_day), days * HOURS_PER_DAY)

    @classmethod
    def of_hours(cls, start: datetime, hours: int) -> Self:
        """Create a window covering ``hours`` full hours from ``start``."""
        return cls(
            start, shift_clamped(start, timedelta(hours=hours) - timedelta.resolution)
        )

    def contains(self, ts: ColumnOrName) -> Column:
        return as_column(ts).between(
            timestamp_ntz_literal(self.start), timestamp_ntz_literal(self.end)
        )


@dataclass(frozen=True)
class PeriodRange:
    """Periods from ``first`` to ``last``, inclusive. The bounds need not be valid hours."""

    first: int
    last: int

    @classmethod
    def of_day(cls, day: date) -> Self:
        """Create the range for one day, including the "hour 24" that manual orders may use."""
        first = _datetime_to_period(start_of_day(day))
        return cls(first, first + HOURS_PER_DAY)

    @classmethod
    def between(cls, start: datetime, end: datetime) -> Self:
        """Create the range of periods covering ``start`` through ``end``."""
        return cls(_datetime_to_period(start), _datetime_to_period(end))

    def contains(self, period: ColumnOrName = "period") -> Column:
        return as_column(period).between(self.first, self.last)

    def hours(self) -> TimeWindow:
        """Return the valid hours as a time window, to filter without computing per-row periods."""
        hour = timedelta(hours=1)
        hour_offsets = range((datetime.max - datetime.min) // hour + 1)

        def offset_to_period(offset: int) -> int:
            return _datetime_to_period(datetime.min + offset * hour)

        start_offset = bisect_left(hour_offsets, self.first, key=offset_to_period)
        stop_offset = bisect_right(hour_offsets, self.last, key=offset_to_period)
        if start_offset >= stop_offset:
            return TimeWindow(datetime.max, datetime.min)
        return TimeWindow.of_hours(
            datetime.min + start_offset * hour, stop_offset - start_offset
        )


def _datetime_to_period(dt: datetime) -> int:
    return dt.year * 1_000_000 + dt.month * 10_000 + dt.day * 100 + dt.hour


def _mark_non_nullable(value: Column, unused_default: Column) -> Column:
    """Mark ``value`` as non-nullable for the optimizer.

    Otherwise every join on it infers an ``IsNotNull`` filter, which is pushed below the
    aggregations and re-evaluates the whole expression for each scanned row.
    """
    return F.coalesce(value, unused_default)
