"""UTC calendar buckets computed from epoch arithmetic.

They do not depend on the session time zone, so a job gives the same days
and months wherever it runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_day(ts: Column) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * 3600)


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole months from one month start to another."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds, with fractions, from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
