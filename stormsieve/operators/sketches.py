"""Weighted sketches whose size is independent of key or value cardinality.

Spark's built-in sketches do not support weights. These use plain aggregates, which run in the JVM.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormsieve.operators.quantiles import (
    count_column_values,
    unpivot_columns,
    compute_quantiles,
)

BINS_PER_OCTAVE = 4096
# With this many buckets per possible heavy hitter, the second pass aggregates at most 1% of keys.
BUCKETS_PER_HEAVY_HITTER = 100


def find_heavy_hitters(
    df: DataFrame, key: str, weight: str, min_share: float
) -> DataFrame:
    """Return keys with at least `min_share` of all positive weight, with `total` and `grand_total`.

    The first pass is a one-row count-min sketch (Cormode and Muthukrishnan, 2005) that sums the
    weights into a fixed number of hash buckets. Every heavy hitter falls in one of at most
    1 / `min_share` heavy buckets, so the second pass sums only their keys. The result is exact.
    """
    df = df.where(F.col(key).isNotNull() & (F.col(weight) > 0))
    bucket = F.pmod(
        F.xxhash64(key), F.lit(math.ceil(BUCKETS_PER_HEAVY_HITTER / min_share))
    )
    buckets, sums = (
        c.to_numpy() for c in df.groupBy(bucket).agg(F.sum(weight)).toArrow()
    )
    grand_total = int(sums.sum())
    candidates = df.where(
        bucket.isin(buckets[sums >= min_share * grand_total].tolist())
    )
    totals = candidates.groupBy(key).agg(F.sum(weight).alias("total"))
    heavy_hitters = totals.where(F.col("total") >= min_share * grand_total)
    return heavy_hitters.withColumn("grand_total", F.lit(grand_total).cast("long"))


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    weight: str | None,
    probabilities: Sequence[float],
    relative_error: float,
) -> dict[str, tuple[int, list[float | None]]]:
    """Return each column's total non-null weight and quantiles, within `relative_error` in rank.

    One pass builds a log-scale histogram, whose size is bounded by the range of the values. Each
    quantile is estimated as the minimum of its bin. If that bin has several distinct values and
    its weight exceeds the error bound, which requires tightly clustered values, the column falls
    back to exact quantiles.
    """
    value = F.col("value")
    histogram = (
        unpivot_columns(df, columns, weight=weight)
        .where(value.isNotNull())
        .groupBy("_column", value < 0, F.floor(F.log2(F.abs(value)) * BINS_PER_OCTAVE))
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.sum("weight").alias("n"),
        )
    )
    estimates = {column: (0, [None] * len(probabilities)) for column in columns}
    for col_index, bins in (
        histogram.toArrow().to_pandas().sort_values("low").groupby("_column")
    ):
        total = int(bins["n"].sum())
        selected = bins.iloc[
            np.searchsorted(bins["n"].cumsum(), np.multiply(probabilities, total))
        ]
        quantiles = selected["low"].tolist()
        if (
            (selected["low"] < selected["high"])
            & (selected["n"] > relative_error * total)
        ).any():
            probs = {f"p{i}": p for i, p in enumerate(probabilities)}
            counts = count_column_values(df, [columns[col_index]], weight=weight)
            quantiles = list(
                compute_quantiles(counts, [], probs, interpolate=False)
                .select(*probs)
                .first()
            )
        estimates[columns[col_index]] = total, quantiles
    return estimates
