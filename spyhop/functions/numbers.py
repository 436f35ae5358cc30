"""Numeric expressions that safely handle nulls, NaN, infinities and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIGINT_LIMIT = 2.0**63


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities. Relies on Spark ordering NaN above every number."""
    return F.abs(value) < float("inf")


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return zero_if_null(F.try_divide(numerator, denominator))


def truncate(value: Column) -> Column:
    """Truncate a double toward zero, returning null if it is not finite."""
    return F.when(is_finite(value), value - value % 1)


def try_to_bigint(value: Column) -> Column:
    """Truncate a double to a bigint, returning null if it is not finite or overflows 64 bits."""
    return F.when(
        (value >= -_BIGINT_LIMIT) & (value < _BIGINT_LIMIT), value.try_cast("bigint")
    )


def variance(value: Column) -> Column:
    """Return the population variance, exactly 0 for constant values regardless of merge order."""
    return F.when(F.max(value) == F.min(value), 0.0).otherwise(F.var_pop(value))


def deviation(value: Column) -> Column:
    """Return the population standard deviation; see :func:`variance`."""
    return F.sqrt(variance(value))
