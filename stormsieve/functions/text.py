"""Trimming and strict number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormsieve.functions.numeric import is_finite

WHITESPACE = " \t\r\n"
PADDED_NUMBER_PATTERN = (
    r"^[ \t\r\n]*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?[ \t\r\n]*\z"
)


def trim(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs, CR and LF. Spark's `trim` strips only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def to_number(text: Column) -> Column:
    """Parse text as a finite decimal number, returning null if it is invalid.

    A plain cast is too lenient: it parses `51F` as 51 and `1d` as 1.
    """
    value = text.try_cast("double")
    return F.when(text.rlike(PADDED_NUMBER_PATTERN) & is_finite(value), value)
