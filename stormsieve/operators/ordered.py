"""Compute running totals, ranks and top-k rows without sorting a large group in one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormsieve.operators.sizing import find_large_groups, get_rows_per_task
from stormsieve.sources.scratch import checkpoint_rows

SortOrder = Sequence[str | Column]


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    sum_cols: Sequence[str],
    lag_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the sum over the group's preceding rows and the group total for each of `sum_cols`.

    The new columns are `<column>_before` and `<column>_total`. For each of `lag_cols`, which must
    increase monotonically in the sort order, `<column>_before` is its value in the previous row.

    If every group fits in one task, this uses a plain window. Otherwise the rows are
    range-partitioned, running totals are computed within each partition, and the totals of the
    preceding partitions are added as offsets.
    """
    df = checkpoint_rows(df)
    if find_large_groups(df, keys).isEmpty():
        return df.withColumns(_scan(keys, order, sum_cols, lag_cols))

    n_partitions = 2 * math.ceil(df.count() / get_rows_per_task(df.sparkSession))
    partition_key = F.struct(*keys, F.spark_partition_id().alias("_slice"))
    # Range boundaries come from a sample, so checkpoint the rows to keep them stable.
    partitioned = checkpoint_rows(
        df.repartitionByRange(n_partitions, *keys, *order).withColumn(
            "_place", partition_key
        )
    )
    offset_exprs = _scan(
        [f"_place.{key}" for key in keys], ["_place._slice"], sum_cols, lag_cols
    )
    offsets = (
        partitioned.groupBy("_place")
        .agg(
            *(F.sum(c).alias(c) for c in sum_cols),
            *(F.max(c).alias(c) for c in lag_cols),
        )
        .select(
            "_place", *(expr.alias(f"_{name}") for name, expr in offset_exprs.items())
        )
    )
    local_exprs = _scan(["_place"], order, sum_cols, lag_cols)
    exprs = {}
    for column in sum_cols:
        exprs[f"{column}_before"] = local_exprs[f"{column}_before"] + F.col(
            f"_{column}_before"
        )
        exprs[f"{column}_total"] = F.col(f"_{column}_total")
    for name in lag_cols:
        exprs[f"{name}_before"] = F.coalesce(
            local_exprs[f"{name}_before"], f"_{name}_before"
        )
    return (
        partitioned.join(offsets, "_place")
        .withColumns(exprs)
        .select(*df.columns, *exprs)
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order: SortOrder, rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    counted = with_running_totals(
        df.withColumn("_one", F.lit(1)), keys, order, ["_one"]
    )
    return counted.select(*df.columns, (F.col("_one_before") + 1).alias(rank_col))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number.

    Spark applies the limit before the shuffle, so each task sends at most `k` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def _scan(
    keys: Sequence[str],
    order: SortOrder,
    sum_cols: Sequence[str],
    lag_cols: Sequence[str],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    exprs = {}
    for sum_col in sum_cols:
        exprs[f"{sum_col}_before"] = F.coalesce(
            F.sum(sum_col).over(preceding_window), F.lit(0)
        )
        exprs[f"{sum_col}_total"] = F.sum(sum_col).over(full_window)
    for lag_col in lag_cols:
        exprs[f"{lag_col}_before"] = F.lag(lag_col).over(window)
    return exprs
