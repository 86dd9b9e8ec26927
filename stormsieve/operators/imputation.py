"""Impute missing values with medians computed from the training data only."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormsieve.operators.quantiles import count_column_values, compute_quantiles


def medians(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, float | None]:
    """Return the exact median of each column, or None for a column with no non-null values.

    `pyspark.ml.feature.Imputer` approximates medians and never averages the two middle values.
    """
    counts = count_column_values(df, columns, weight=weight)
    stats = compute_quantiles(counts, ["column_name"], {"median": 0.5}).select(
        "column_name", "median"
    )
    return dict.fromkeys(columns) | dict(stats.collect())


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls with each column's fill value, leaving non-null values unchanged."""
    return df.withColumns(
        {c: F.coalesce(c, F.lit(value)) for c, value in fill_values.items()}
    )
