"""Timestamp conversions, calendar keys and time ranges.

All timestamps are ``timestamp_ntz`` values in UTC. Spark's ``date_format``, ``date_trunc`` and
``unix_micros`` convert these through the session time zone, which shifts any that fall in a
daylight saving gap, so the expressions here use calendar fields and intervals instead.
"""

import re
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    convert_timezone,
    dayofmonth,
    dayofweek,
    expr,
    extract,
    floor,
    hour,
    lit,
    lpad,
    rint,
    trunc,
    unix_date,
    weekofyear,
    when,
)

from hubbub.functions.columns import ColumnOrName, column, integer_divide

GRAINS = ("hour", "day", "week", "month")

# Row labels of a weekly schedule, Sunday first. Legacy reports spell Friday "5Fru".
DAY_LABELS = ("0Sun", "1Mon", "2Tues", "3Wed", "4Thu", "5Fri", "6Sat")
COMPAT_DAY_LABELS = ("0Sun", "1Mon", "2Tues", "3Wed", "4Thu", "5Fru", "6Sat")

HOURS_PER_WEEK = 168
MICROS_PER_SECOND = 1_000_000
UNKNOWN_MONTH = "unknown"

# Epoch seconds at the start of the years 1 and 10000.
_MIN_EPOCH_SECONDS = -62_135_596_800
_END_EPOCH_SECONDS = 253_402_300_800

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def time_literal(dt: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat(' ')}'")


def parse_time(text: str) -> datetime:
    """Parse a ``yyyyMMddHHmmss`` timestamp, raising ``ValueError`` for any other input."""
    if isinstance(text, str) and re.fullmatch(r"[0-9]{14}", text):
        with suppress(ValueError):
            return datetime.fromisoformat(f"{text[:8]}T{text[8:]}")
    raise ValueError(f"expected a time as yyyyMMddHHmmss, got {text!r}")


@dataclass(frozen=True)
class TimeRange:
    """A UTC time range with inclusive bounds."""

    start: datetime
    end: datetime

    @classmethod
    def parse(cls, first: str, second: str) -> "TimeRange":
        """Parse a range from two ``yyyyMMddHHmmss`` timestamps, given in either order."""
        return cls(*sorted((parse_time(first), parse_time(second))))

    @classmethod
    def of_days(cls, start_date: date, end_date: date) -> "TimeRange":
        """Build a range from the start of ``start_date`` to the end of ``end_date``."""
        return cls(
            datetime.combine(start_date, time.min), datetime.combine(end_date, time.max)
        )

    def contains(self, timestamp: ColumnOrName) -> Column:
        """Check whether the timestamp is in the range. Returns null for a null timestamp."""
        return column(timestamp).between(
            time_literal(self.start), time_literal(self.end)
        )

    def around(self) -> tuple[float, float]:
        """Return the bounds as epoch seconds, padded by one second, for filtering raw epochs at scan time."""
        return (self.start - _EPOCH).total_seconds() - 1, (
            self.end - _EPOCH
        ).total_seconds() + 1


# Timestamps outside these years are caused by clock errors.
VALID_TIME_RANGE = TimeRange.of_days(date(2010, 1, 1), date(2030, 12, 31))


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return time_literal(_EPOCH) + expr(_MICROSECOND) * micros


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return integer_divide(column(end) - column(start), expr(_MICROSECOND))


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return micros_between(time_literal(_EPOCH), timestamp)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as a double, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a microsecond-precision timestamp, or null for NaN and years outside 1 to 9999."""
    seconds = column(seconds)
    whole_seconds = floor(seconds)
    fraction_micros = rint((seconds - whole_seconds) * MICROS_PER_SECOND).cast("long")
    in_range = (seconds >= _MIN_EPOCH_SECONDS) & (seconds < _END_EPOCH_SECONDS)
    return when(
        in_range, from_micros(whole_seconds * MICROS_PER_SECOND + fraction_micros)
    )


def to_epoch(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch seconds as an exact decimal."""
    return (column(timestamp) - time_literal(_EPOCH)).cast("decimal(18,6)")


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return column(timestamp).cast("date")


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return the number of whole hours since the Unix epoch. Consecutive hours differ by one."""
    return unix_date(day_of(timestamp)).cast("long") * 24 + hour(timestamp)


def hour_start(epoch_hours: ColumnOrName) -> Column:
    """Convert an :func:`epoch_hour` value to the timestamp at the start of that hour."""
    return from_micros(column(epoch_hours) * (3600 * MICROS_PER_SECOND))


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(timestamp), "month")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's ISO week."""
    return trunc(day_of(timestamp), "week")


def dow_hour(timestamp: ColumnOrName) -> tuple[Column, Column]:
    """Return the ``dow`` (0 to 6, Sunday first) and ``hour`` (0 to 23) columns."""
    return (dayofweek(timestamp) - 1).alias("dow"), hour(timestamp).alias("hour")


def local_time(timestamp: ColumnOrName, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in the given time zone."""
    if time_zone == "UTC":
        return column(timestamp)
    return convert_timezone(lit("UTC"), lit(time_zone), timestamp)


def week_key(timestamp: ColumnOrName, compat: bool = False) -> Column:
    """Return the ISO week-year followed by the two-digit ISO week.

    With ``compat``, the calendar year is used instead to match legacy charts. This groups 1 January 2017
    under 201752, together with the last week of December 2017.
    """
    day = day_of(timestamp)
    year = F.year(day) if compat else extract(lit("YEAROFWEEK"), day)
    return _zero_pad(year * 100 + weekofyear(day), 6)


def period_key(timestamp: ColumnOrName, grain: str, compat: bool = False) -> Column:
    """Return a sortable period key at the given grain: yyyyMMddHH, yyyyMMdd, :func:`week_key` or yyyyMM."""
    validate_grain(grain)
    if grain == "week":
        return week_key(timestamp, compat)
    month = F.year(timestamp) * 100 + F.month(timestamp)
    if grain == "month":
        return _zero_pad(month, 6)
    day = month * 100 + dayofmonth(timestamp)
    if grain == "day":
        return _zero_pad(day, 8)
    return _zero_pad(day.cast("long") * 100 + hour(timestamp), 10)


def month_label(timestamp: ColumnOrName) -> Column:
    """Return the month as yyyyMM, or ``unknown`` for a null timestamp."""
    return coalesce(period_key(timestamp, "month"), lit(UNKNOWN_MONTH))


def validate_grain(grain: str) -> None:
    """Raise ``ValueError`` if the grain is not one of :data:`GRAINS`."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}; got {grain!r}")


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
