"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_timestamp_literal(value: date | str) -> Column:
    """Convert a date, datetime or ISO string to ``timestamp_ntz``. Dates map to midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return F.expr(f"INTERVAL {num_days:d} DAYS")


def month_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")
