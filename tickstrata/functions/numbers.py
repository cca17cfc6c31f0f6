"""Numeric expressions that behave the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, pmod, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true if the value is neither NaN nor infinite. Spark orders NaN above infinity."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_valid_price(price: Column | str) -> Column:
    """Return true for a finite, positive price. Plain comparisons allow Parquet predicate pushdown."""
    price = as_column(price)
    return (price > 0) & (price < math.inf)


def is_valid_volume(volume: Column | str) -> Column:
    """Return true for a finite, non-negative volume."""
    volume = as_column(volume)
    return (volume >= 0) & (volume < math.inf)


def truncating_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers or decimals exactly, truncating toward zero; ``/`` would cast integers to double."""
    return call_function("div", dividend, lit(divisor))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide like ``truncating_divide``, but round toward negative infinity."""
    return truncating_divide(dividend - pmod(dividend, lit(divisor)), divisor)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum the value over rows matching the condition, returning 0 if none match."""
    return F.sum(when(condition, as_column(value)).otherwise(0))


def varies(value: Column | str) -> Column:
    """Return true if a group's values differ. Variance can be slightly nonzero even for equal values."""
    return F.min(value) < F.max(value)
