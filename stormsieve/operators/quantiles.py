"""Exact quantiles and box plot statistics, computed from value counts.

Spark's `percentile` holds all distinct values of a group in one aggregation buffer. Here the
rows are first aggregated to a table of `value` and `weight` (its row count), and the
quantiles are derived from the cumulative weights.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormsieve.functions.numeric import EPSILON, sum_where
from stormsieve.operators.joins import GROUP_ROWS, join_group_summary
from stormsieve.operators.ordered import with_running_totals
from stormsieve.sources.scratch import checkpoint_rows

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
# Distance from a quartile to its Tukey fence, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def count_column_values(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute value counts, including nulls, for several numeric columns in one pass.

    Returns the keys, `column_name`, `value` and `weight`. Rows are weighted by `weight` if given.
    """
    return (
        unpivot_columns(df, columns, keys, weight)
        .groupBy(*keys, "_column", "value")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("column_name", F.get(F.lit(list(columns)), "_column"))
        .select(*keys, "column_name", "value", "weight")
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Unpivot to one row per cell, with the keys, `weight`, column index `_column` and `value`."""
    values = F.array(*(F.col(column).cast("double") for column in columns))
    weights = F.col(weight) if weight else F.lit(1)
    return df.select(
        *keys, weights.alias("weight"), F.posexplode(values).alias("_column", "value")
    )


def compute_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    probs: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Return each group's `n_rows`, non-null `n_values`, `mean_value` and the quantiles in `probs`.

    Quantile p is at rank 1 + p(n - 1) of the n sorted values. A fractional rank is interpolated
    linearly, or takes the lower value if `interpolate` is False.
    """
    value = F.col("value")
    counts = counts.withColumn(
        "known", F.when(value.isNotNull(), F.col("weight")).otherwise(0)
    )
    cumulative_counts = with_running_totals(counts, keys, ["value"], ["known"])

    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("known_before") <= rank, value))

    def quantile(p: float) -> Column:
        rank = (F.col("known_total") - 1) * p
        lower = value_at(F.floor(rank))
        if not interpolate:
            return lower
        return lower + F.max(rank - F.floor(rank)) * (value_at(F.ceil(rank)) - lower)

    return cumulative_counts.groupBy(*keys).agg(
        F.sum("weight").alias("n_rows"),
        F.sum("known").alias("n_values"),
        F.try_divide(F.sum(value * F.col("known")), F.sum("known")).alias("mean_value"),
        *(quantile(p).alias(name) for name, p in probs.items()),
    )


def compute_iqr_fences(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's quartiles, `lower_fence` and `upper_fence` for `join_group_summary`."""
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return compute_quantiles(counts, keys, QUARTILES).select(
        *keys,
        F.col("n_rows").alias(GROUP_ROWS),
        *QUARTILES,
        (F.col("q1") - margin).alias("lower_fence"),
        (F.col("q3") + margin).alias("upper_fence"),
    )


def classify_outlier(value: Column) -> Column:
    """Return `low` or `high` for a value outside its row's IQR fences, otherwise null."""
    too_low = F.col("lower_fence") - value > EPSILON
    too_high = value - F.col("upper_fence") > EPSILON
    return F.when(too_low, "low").when(too_high, "high")


def box_plots(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's quartiles, whiskers (extremes within the fences) and outlier count."""
    value = F.col("value")
    counts = checkpoint_rows(counts.filter(value.isNotNull()))
    is_inlier = classify_outlier(value).isNull()
    return (
        join_group_summary(counts, compute_iqr_fences(counts, keys), keys)
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("n_rows"),
            F.min(F.when(is_inlier, value)).alias("lower_whisker"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.max(F.when(is_inlier, value)).alias("upper_whisker"),
            sum_where(~is_inlier, F.col("weight")).alias("n_outliers"),
        )
    )
