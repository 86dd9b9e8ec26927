"""Expressions that parse daily weather station reports and derive features from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormsieve.functions.numeric import flag
from stormsieve.functions.text import to_number, trim

# Station report fields. All are numeric measures except the weather codes.
REPORT_FIELDS = (
    "tmax",
    "tmin",
    "tavg",
    "depart",
    "dewpoint",
    "wetbulb",
    "heat",
    "cool",
    "sunrise",
    "sunset",
    "codesum",
    "snowfall",
    "preciptotal",
    "stnpressure",
    "sealevel",
    "resultspeed",
    "resultdir",
    "avgspeed",
)
MEASURES = tuple(field for field in REPORT_FIELDS if field != "codesum")
# Sentinel values for missing and trace readings, and the inches imputed for a trace.
NOT_MEASURED = "M"
TRACE = "T"
TRACE_INCHES = 0.005
TRACE_MEASURES = ("snowfall", "preciptotal")
# Weather codes for rain, drizzle and snow.
WET_CODES = ("RA", "DZ", "SN")
# Days below this temperature, in degrees Fahrenheit, are classified as cold.
COLD_THRESHOLD = 51.0


def is_trace(measure: str) -> Column:
    """Check whether a raw measure is the trace sentinel. Applies only to rain and snow."""
    if measure not in TRACE_MEASURES:
        return F.lit(False)
    return trim(F.col(measure)) == TRACE


def reading(measure: str) -> Column:
    """Parse a raw measure as a number, keeping its name. Missing or invalid values become null."""
    value = to_number(F.col(measure))
    if measure in TRACE_MEASURES:
        value = F.when(is_trace(measure), TRACE_INCHES).otherwise(value)
    return value.alias(measure)


def is_reported(raw_value: Column) -> Column:
    """Check that a raw value is neither null nor exactly the `NOT_MEASURED` sentinel."""
    return raw_value != NOT_MEASURED


def is_raining(precipitation: Column) -> Column:
    """Return 1 for any precipitation, including trace amounts, or 0 for none or null."""
    return flag(precipitation > 0)


def is_coded_wet(codes: Column) -> Column:
    """Check for rain, drizzle or snow codes, including within compound codes such as `TSRA`."""
    return codes.isNotNull() & codes.rlike(f"(?i){'|'.join(WET_CODES)}")


def day_type(rain_flag: Column) -> Column:
    """Return the chart label for a rain flag."""
    return F.when(rain_flag == 1, "Rainy Day").otherwise("Clear Day")


def temperature_band(temperature: Column, threshold: float = COLD_THRESHOLD) -> Column:
    """Return the chart label for a temperature: `Cold` below the threshold, `Warm` at or above."""
    return F.when(temperature < threshold, "Cold").when(
        temperature >= threshold, "Warm"
    )
