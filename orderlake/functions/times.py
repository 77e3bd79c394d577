"""Date and time expressions on UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions import as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def is_before(timestamp: Column | str, cutoff_date: date) -> Column:
    """Check whether a timestamp or date is before the start of ``cutoff_date``."""
    return as_column(timestamp) < F.lit(cutoff_date.isoformat()).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def date_key(timestamp: Column | str) -> Column:
    """Return the yyyyMMdd integer that fact tables use as a foreign key to the date dimension."""
    day = day_of(timestamp)
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from ``start`` to ``end``: 23:59 to 00:01 is one day. May be negative."""
    return F.datediff(day_of(end), day_of(start))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds from ``start`` to ``end``, or null if ``end`` is before ``start``."""
    start, end = as_column(start), as_column(end)
    return F.when(end >= start, (end - start).cast("long"))


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes for timestamp arithmetic and comparisons."""
    return F.expr(f"INTERVAL {count} MINUTES")


def to_utc(instant: Column | str) -> Column:
    """Convert a TIMESTAMP_LTZ to a TIMESTAMP_NTZ in UTC."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(instant)


def to_instant(timestamp: Column | str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to the TIMESTAMP_LTZ that watermarks require."""
    return F.timestamp_seconds(
        (as_column(timestamp) - F.expr(_EPOCH)).cast("decimal(20,6)")
    )


def utc_now() -> Column:
    """Return the start time of the query or micro-batch in UTC."""
    return to_utc(F.current_timestamp())


def delivery_measures() -> dict[str, Column]:
    """Return the days from purchase to delivery, and from estimated to actual delivery."""
    return {
        "delivery_days": days_between("purchase_ts", "delivered_ts"),
        "delivery_delay_days": days_between("estimated_ts", "delivered_ts"),
    }


def is_late() -> Column:
    """Check whether delivery was after the estimated date; null if either timestamp is null."""
    return days_between("estimated_ts", "delivered_ts") > 0
