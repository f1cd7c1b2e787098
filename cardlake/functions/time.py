"""Time helpers that never depend on the session time zone.

All stored times are instants.  Day, month and hour boundaries are UTC by definition, so
they are computed from epoch microseconds instead of the session's local calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_micros(value) -> int:
    """Epoch microseconds of a datetime, date or ISO string; naive values are UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def to_date(value) -> dt.date:
    """A date from a date, datetime (UTC) or ISO string."""
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).date() if value.tzinfo else value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def months_between(start, end) -> tuple[dt.date, dt.date]:
    """The first days of the UTC months of the first and last instant of ``[start, end)``."""
    epoch = dt.datetime(1970, 1, 1)
    first, last = (epoch + dt.timedelta(microseconds=m) for m in (to_micros(start), to_micros(end) - 1))
    return first.date().replace(day=1), last.date().replace(day=1)


def instant(value) -> Column:
    """A timestamp literal for an instant; naive inputs are read as UTC."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def floor_micros(col: Column, unit: int) -> Column:
    micros = F.unix_micros(col)
    return micros - F.pmod(micros, F.lit(unit))


def utc_day(col: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date((floor_micros(col, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int"))


def utc_month(col: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_day(col), "MM")


def day_start(day: Column) -> Column:
    """Midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)
