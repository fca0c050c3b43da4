"""Rounding and display formats used by the views and dashboard reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def r2(value: Column, type_name: str = "decimal(10,2)") -> Column:
    """Round half up to 2 places and store as ``type_name``.

    Inputs are decimals, so the rounding is exact; a value too large for the
    target type becomes NULL instead of failing the job.
    """
    return F.round(value, 2).try_cast(type_name)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a decimal with 18 places, NULL when the divisor is 0 or NULL.

    Both sides are money or counts (at most 2 places); as decimal(20,2) their
    quotient keeps 18 places, so a later half-up rounding to 2 places is exact.
    """
    num = numerator.try_cast("decimal(20,2)")
    den = F.nullif(denominator, F.lit(0)).try_cast("decimal(20,2)")
    return F.try_divide(num, den)


def growth_pct(value: Column, previous: Column) -> Column:
    """100 x (value - previous) / previous rounded half up, NULL if previous is NULL or 0."""
    return r2(ratio((value - previous) * 100, previous))


def mean_as_double(total: Column, count: Column) -> Column:
    """Unrounded mean as a double: the decimal sum over the count, NULL for no rows."""
    return F.try_divide(total.cast("double"), F.nullif(count, F.lit(0)).cast("double"))


def currency_text(amount: Column) -> Column:
    """``$1,234.50`` style text; a negative amount is written ``-$12.00``."""
    rounded = F.round(amount.cast("decimal(38,10)"), 2)
    body = F.concat(F.lit("$"), F.format_number(F.abs(rounded), 2))
    return F.when(rounded < 0, F.concat(F.lit("-"), body)).otherwise(body)


def nan_to_null(value: Column) -> Column:
    """NaN becomes NULL, so reports never show it."""
    return F.when(~F.isnan(value), value)
