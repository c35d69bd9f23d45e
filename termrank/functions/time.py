"""UTC calendar arithmetic that does not depend on the session time zone.

Days are counted from epoch microseconds, so the same instant falls on the same UTC day
whatever ``spark.sql.session.timeZone`` a cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_number(ts: Column | str) -> Column:
    """Whole UTC days since 1970-01-01 of a timestamp."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_day_start(ts: Column | str) -> Column:
    """The instant of UTC midnight starting the timestamp's day."""
    return F.timestamp_micros(utc_day_number(ts).cast("long") * F.lit(MICROS_PER_DAY))


def utc_month(ts: Column | str) -> Column:
    """The first day of the timestamp's UTC calendar month, as a date."""
    return F.trunc(utc_date(ts), "month")


def days_after(start: Column | str, days: int) -> Column:
    """The time ``days`` times 24 hours later, whatever the session time zone's clock changes."""
    return F.timestamp_micros(F.unix_micros(start) + days * MICROS_PER_DAY)
