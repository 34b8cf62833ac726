"""Time helpers that give the same answer whatever the session time zone is."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def as_date(value: str | dt.date) -> dt.date:
    """A date from an ISO string, a date or a datetime."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_utc_timestamp(value: str | dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime; naive input is read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic, clamping the day to the target month's length."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def midnight_utc(day: dt.date) -> dt.datetime:
    """00:00 UTC of a calendar day, as an aware datetime."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def freshness_cutoff(as_of: str | dt.date, months: int) -> dt.datetime:
    """`as_of` minus `months` calendar months, at 00:00 UTC."""
    return midnight_utc(add_months(as_date(as_of), -months))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of a timestamp, as timestamp_ntz."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(utc_wall_clock(ts))


def month_start(day: Column | str) -> Column:
    """First day of the calendar month of a date column."""
    c = F.col(day) if isinstance(day, str) else day
    return F.trunc(c, "month")


def iso_date(day: Column | str) -> Column:
    """ISO-8601 text of a date, as written in the catalog export."""
    c = F.col(day) if isinstance(day, str) else day
    return F.date_format(c, "yyyy-MM-dd")
