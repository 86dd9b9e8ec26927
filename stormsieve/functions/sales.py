"""Calendar features for sales and the log transform used to model demand."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormsieve.functions.numeric import flag

# Month numbers for each season.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}


def weekday_number(date: Column) -> Column:
    """Return the ISO day of the week (Monday is 1, Sunday is 7)."""
    return F.weekday(date) + 1


def is_weekend(date: Column) -> Column:
    """Return 1 for Saturday and Sunday, or 0 for other days and null dates."""
    return flag(weekday_number(date) >= 6)


def season(date: Column) -> Column:
    """Return the season name for a date."""
    by_month = {month: name for name, months in SEASONS.items() for month in months}
    return F.get(
        F.lit([by_month[month] for month in sorted(by_month)]), F.month(date) - 1
    )


def log_units(units: Column) -> Column:
    """Return ln(units + 1), or null for negative units (product returns).

    The transform reduces the influence of bulk orders and is defined for days with zero sales.
    """
    return F.when(units >= 0, F.log1p(units))
