"""Numeric validation and safe division."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def is_finite(column: str) -> Column:
    """Check that a value is not infinite or NaN; null for null. Supports Parquet pushdown."""
    value = F.col(column)
    return (value > -math.inf) & (value < math.inf)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
