"""Calendar buckets and day counts over zone-less trip timestamps.

Trip times are local wall-clock ``TIMESTAMP_NTZ`` values. Every expression here stays in that
type family so the session time zone never changes a bucket: ``trunc`` on the date replaces
``date_trunc`` (which would return a zoned timestamp), and elapsed days come from subtracting
the timestamps (a day-time interval), not from a zone-aware ``timestampdiff``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeshare.functions.rounding import as_col


def trip_date(ts="trip_start_time") -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(as_col(ts))


def month_start(ts="trip_start_time") -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(as_col(ts)), "month")


def hour_of_day(ts="trip_start_time") -> Column:
    return F.hour(as_col(ts))


def whole_days_between(lo, hi) -> Column:
    """Whole 24-hour periods from ``lo`` to ``hi`` (the day field of ``hi - lo``)."""
    return F.extract(F.lit("DAY"), as_col(hi) - as_col(lo)).cast("long")


def elapsed_days(lo, hi) -> Column:
    """Whole 24-hour periods from the first to the last time, plus one."""
    return whole_days_between(lo, hi) + F.lit(1)


def calendar_days(lo, hi) -> Column:
    """Calendar dates from the first time's date to the last time's date, inclusive."""
    return (F.datediff(F.to_date(as_col(hi)), F.to_date(as_col(lo))) + F.lit(1)).cast("long")


def hours_between(lo, hi) -> Column:
    """Fractional hours from ``lo`` to ``hi`` (microsecond precision)."""
    interval = as_col(hi) - as_col(lo)
    seconds = (
        F.extract(F.lit("DAY"), interval).cast("double") * 86400.0
        + F.extract(F.lit("HOUR"), interval).cast("double") * 3600.0
        + F.extract(F.lit("MINUTE"), interval).cast("double") * 60.0
        + F.extract(F.lit("SECOND"), interval).cast("double")
    )
    return seconds / F.lit(3600.0)
