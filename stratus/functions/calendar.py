"""Calendar fields computed from epoch seconds, so they are UTC whatever the session zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# English weekday names, Sunday first (day_of_week 1 = Sunday).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unix_hours(ts) -> Column:
    """Whole hours since the epoch (floor)."""
    return F.floor(F.unix_seconds(_col(ts)) / F.lit(3600))


def utc_unix_date(ts) -> Column:
    return F.floor(F.unix_seconds(_col(ts)) / F.lit(86400))


def utc_date(ts) -> Column:
    return F.date_from_unix_date(utc_unix_date(ts).cast("int"))


def utc_hour(ts) -> Column:
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)), F.lit(24))


def utc_day_of_week(ts) -> Column:
    """1 = Sunday ... 7 = Saturday; 1970-01-01 was a Thursday (5)."""
    return F.pmod(utc_unix_date(ts) + F.lit(4), F.lit(7)) + F.lit(1)


def utc_day_name(ts) -> Column:
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.element_at(names, utc_day_of_week(ts).cast("int"))


def utc_month_name(ts) -> Column:
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.element_at(names, F.month(utc_date(ts)))


def truncate_hour(ts) -> Column:
    """The whole UTC hour holding ``ts``."""
    return F.timestamp_seconds(unix_hours(ts) * F.lit(3600))
