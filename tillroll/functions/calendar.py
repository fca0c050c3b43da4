"""Calendar parts of invoice times (all times are shop-local, without zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week_number(ts: Column) -> Column:
    """0 for Sunday up to 6 for Saturday."""
    return (F.dayofweek(ts) - 1).cast("int")


def day_name(ts: Column) -> Column:
    """Three-letter English weekday: Sun, Mon, ... Sat."""
    return F.dayname(ts)


def month_start(ts: Column) -> Column:
    """First instant of the calendar month, kept as timestamp_ntz."""
    return F.trunc(F.to_date(ts), "MM").cast("timestamp_ntz")


def calendar_days(start: Column, end: Column) -> Column:
    """Calendar-day boundaries crossed from ``start`` to ``end`` (23:50 to 00:10 is one day)."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("int")


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal (no zone arithmetic, whatever the session time zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
