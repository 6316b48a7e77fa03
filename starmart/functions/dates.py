"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(col: Column | str) -> Column:
    """First day of the month of a date; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return (micros / F.lit(1_000_000)).cast("long")


def calendar_parts(day: Column | str) -> list[Column]:
    """year, month, year_month ('yyyy-MM'), quarter and day_of_week (Sunday = 0)."""
    d = F.col(day) if isinstance(day, str) else day
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.quarter(d).alias("quarter"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
    ]
