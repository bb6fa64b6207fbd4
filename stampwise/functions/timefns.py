"""Time helpers: UTC and local calendar dates, dashboard period bounds.

Column helpers work from epoch microseconds so their result does not depend
on the session time zone. Period bounds are computed once on the driver as
literal timestamps, so the filter that uses them reaches the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_US = 86_400_000_000
PERIODS = ("today", "week", "month", "all")


def as_datetime(value) -> datetime:
    """Accept an aware datetime or ISO text; naive values are taken as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int"))


def local_micros(ts: Column, tz: str) -> Column:
    """Local wall-clock time in ``tz`` as microseconds counted like UTC."""
    if tz in ("UTC", "Etc/UTC", "Z"):
        return F.unix_micros(ts)
    return F.unix_micros(F.from_utc_timestamp(ts, tz))


def local_date(ts: Column, tz: str = "UTC") -> Column:
    return F.date_from_unix_date(F.floor(local_micros(ts, tz) / F.lit(DAY_US)).cast("int"))


def month_day_label(ts: Column, tz: str = "UTC") -> Column:
    """English abbreviated month and unpadded day, such as ``Jan 5``."""
    return F.date_format(local_date(ts, tz), "MMM d")


def month_day_time_label(ts: Column, tz: str = "UTC") -> Column:
    """``MMM d hh:mm AM`` in ``tz``, such as ``Jan 5 09:07 PM``."""
    micros = local_micros(ts, tz)
    minute_of_day = F.floor(F.pmod(micros, F.lit(DAY_US)) / F.lit(60_000_000)).cast("int")
    hour = F.floor(minute_of_day / 60).cast("int")
    minute = minute_of_day % 60
    hour12 = F.when(hour % 12 == 0, F.lit(12)).otherwise(hour % 12)
    ampm = F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return F.format_string("%s %02d:%02d %s", month_day_label(ts, tz), hour12, minute, ampm)


def period_bound(period: str, as_of, tz: str = "UTC") -> datetime | None:
    """Lower bound of a dashboard period; ``None`` for ``all``.

    today: local midnight of as_of's date; week: the same local wall time seven
    days earlier; month: local 00:00 on the 1st of as_of's month.
    """
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}")
    if period == "all":
        return None
    zone = ZoneInfo(tz)
    local = as_datetime(as_of).astimezone(zone).replace(tzinfo=None)
    if period == "today":
        wall = local.replace(hour=0, minute=0, second=0, microsecond=0)
    elif period == "week":
        wall = local - timedelta(days=7)
    else:
        wall = local.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    return wall.replace(tzinfo=zone).astimezone(timezone.utc)


def minus_calendar_years(as_of, years: int) -> datetime:
    """Same month, day and time ``years`` earlier; 29 February maps to the 28th."""
    t = as_datetime(as_of)
    try:
        return t.replace(year=t.year - years)
    except ValueError:
        return t.replace(year=t.year - years, day=28)


def ts_lit(value) -> Column:
    return F.lit(as_datetime(value)).cast("timestamp")
