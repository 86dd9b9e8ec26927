"""Numeric expressions with explicit edge-case handling."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this tolerance are treated as floating-point rounding error.
EPSILON = 1e-9


def snap_to_zero(value: Column) -> Column:
    """Replace values with a magnitude below `EPSILON` with 0."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum `amount` over the rows that match the condition, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))
