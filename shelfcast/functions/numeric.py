"""Numeric expressions that treat NaN as missing and floating-point rounding error as zero."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price or unit differences below this threshold are rounding errors caused by summation order.
AMOUNT_TOLERANCE = 1e-6
# Equivalent threshold for values between -1 and 1, such as sines and correlations.
RATIO_TOLERANCE = 1e-9


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column | str) -> Column:
    """Check whether the value is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def total(value: Column | str) -> Column:
    """Return the group's sum, ignoring null and NaN, or 0 if no values remain."""
    return F.coalesce(F.sum(nan_to_null(value)), F.lit(0.0))


def mean(value: Column | str) -> Column:
    """Return the group's mean, ignoring null and NaN."""
    return F.avg(nan_to_null(value))


def has_multiple_values(value: Column | str) -> Column:
    """Check whether the group has at least two distinct non-null values."""
    return F.coalesce(F.min(value) < F.max(value), F.lit(False))


def snap_to_zero(value: Column, tolerance: float = AMOUNT_TOLERANCE) -> Column:
    """Replace the value with 0 if its magnitude is below ``tolerance``."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def clip(value: Column, low: float | None, high: float | None) -> Column:
    """Clip a value to inclusive bounds, preserving nulls. ``None`` disables a bound."""
    lower, upper = F.lit(low), F.lit(high)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def remapped(value: Column, mapping: Mapping[int, int]) -> Column:
    """Remap ids, leaving unmapped ids as is. Unlike ``replace``, this keeps 64-bit precision."""
    result = value
    for old_id, new_id in mapping.items():
        result = F.when(value == old_id, new_id).otherwise(result)
    return result


def is_price_increase(price: Column, previous_price: Column) -> Column:
    """Check whether the price rose by at least ``AMOUNT_TOLERANCE``; false for missing prices."""
    return F.coalesce(
        nan_to_null(price - previous_price) >= AMOUNT_TOLERANCE, F.lit(False)
    )
