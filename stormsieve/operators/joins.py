"""Join a large, skewed table to a table whose size is only known at run time.

A small side is broadcast. Otherwise the large table's hot keys are salted in proportion to their
row counts, and the matching rows are replicated once per salt. Adaptive query execution alone does
not handle this reliably: it detects skew by compressed size, and duplicate rows compress well.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormsieve.operators.sizing import (
    fits_broadcast,
    get_max_chunks,
    estimate_num_partitions,
    is_auto_broadcast,
    get_rows_per_task,
    safe_to_broadcast,
)
from stormsieve.sources.scratch import checkpoint_rows

GROUP_ROWS = "group_rows"
# Caps the broadcast list of salted groups. Any group left out holds under 0.01% of the rows.
MAX_SALTED_GROUPS = 10_000
SAMPLED_ROWS_PER_TASK = 100
# A group is common if it holds at least 1 / COMMON_GROUPS of the rows, so at most this many are.
COMMON_GROUPS = 10_000
# A task's hash table may hold as many values as `get_rows_per_task` rows of this many columns.
HASHED_COLUMNS = 4

# Salting replicates the right side, so joins that keep unmatched right rows are not supported.
JoinType = Literal["inner", "left", "left_semi", "left_anti"]
# A transform that expands each row into zero or more rows, preserving its columns.
Expansion = Callable[[DataFrame], DataFrame]


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    sized_by: DataFrame | None = None,
    how: JoinType = "inner",
) -> DataFrame:
    """Join two tables so that no hot key in `left` overloads a task. Null keys are not salted.

    Group sizes are estimated from a sample, which affects the partitioning but never the result.
    Pass `sized_by` to sample a table that has the same keys as `left` and is cheaper to read.
    """
    keys = list(keys)
    if is_auto_broadcast(right):
        return left.join(right, keys, how)
    sample = sample_group_sizes((left if sized_by is None else sized_by).select(keys))
    return join_salted(left, right, keys, find_hot_keys(sample, keys), how)


def skew_join_stored(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner `skew_join` on tables that are cheap enough to scan that both can be sized."""
    keys = list(keys)
    if safe_to_broadcast(right, keys):
        return left.join(F.broadcast(right), keys)
    hot_keys = find_hot_keys(sample_group_sizes(left.select(keys)), keys)
    return join_salted(left, right, keys, hot_keys, n_rows=left.count())


def sample_group_sizes(df: DataFrame) -> DataFrame:
    """Sample just enough rows to detect hot keys, adding the sampling weight as `group_rows`."""
    fraction = min(SAMPLED_ROWS_PER_TASK / get_rows_per_task(df.sparkSession), 1.0)
    return df.sample(fraction, seed=0).withColumn(GROUP_ROWS, F.lit(1 / fraction))


def find_hot_keys(sizes: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys whose total `group_rows` exceeds the per-task limit, or None if none do."""
    spark = sizes.sparkSession
    n_tasks = F.ceil(F.sum(GROUP_ROWS) / get_rows_per_task(spark))
    salts = sizes.groupBy(*keys).agg(
        F.least(n_tasks, F.lit(get_max_chunks(spark))).alias("_salts")
    )
    hot_keys = salts.filter(F.col("_salts") > 1).dropna()
    top_keys = hot_keys.orderBy(F.desc("_salts")).limit(MAX_SALTED_GROUPS).toArrow()
    return spark.createDataFrame(top_keys, hot_keys.schema) if len(top_keys) else None


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join `df` to its per-group statistics, such as each item's model.

    The `group_rows` column of `summary` holds each group's approximate row count. If `summary` is
    too large to broadcast but a few groups make up most of a large `df`, their statistics are
    broadcast and only the remaining rows are shuffled. In that case `df` is read twice.
    """
    keys = list(keys)
    summary = checkpoint_rows(summary)
    if fits_broadcast(summary):
        return df.join(F.broadcast(summary.drop(GROUP_ROWS)), keys)
    sizes = summary.groupBy(keys).agg(F.max(GROUP_ROWS).alias(GROUP_ROWS))
    stats = summary.drop(GROUP_ROWS)
    n_rows = _sum_group_rows(sizes)
    if estimate_num_partitions(df.sparkSession, n_rows) is None:
        return join_salted(df, stats, keys, find_hot_keys(sizes, keys))

    is_common = F.col(GROUP_ROWS) >= n_rows / COMMON_GROUPS
    common = checkpoint_rows(sizes.filter(is_common))
    rare = sizes.filter(~is_common)
    common_keys = F.broadcast(common.select(keys))
    n_rare = n_rows - _sum_group_rows(common)
    common_stats = stats.join(common_keys, keys, "left_semi")
    if n_rare > n_rows / 2 or not fits_broadcast(common_stats):
        return join_salted(df, stats, keys, find_hot_keys(sizes, keys), n_rows=n_rows)
    rare_df = df.join(common_keys, keys, "left_anti")
    rare_joined = join_salted(
        rare_df, stats, keys, find_hot_keys(rare, keys), n_rows=n_rare
    )
    return df.join(F.broadcast(common_stats), keys).unionByName(rare_joined)


def _sum_group_rows(sizes: DataFrame) -> int:
    return sizes.agg(F.sum(GROUP_ROWS)).first()[0] or 0


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join `df` against a much larger existing table. `df` is read more than once.

    If the incoming keys can be broadcast, the existing table is scanned but never shuffled.
    """
    keys = list(keys)
    existing_keys = existing_df.select(keys)
    if fits_broadcast(df.select(keys)):
        existing_keys = existing_keys.join(
            F.broadcast(df.select(keys)), keys, "left_semi"
        )
    return df.join(existing_keys, keys, "left_anti")


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    how: JoinType = "inner",
    n_rows: int | None = None,
) -> DataFrame:
    """Join two tables, salting the keys that `find_hot_keys` found in `left`.

    Uses `join_shuffled` if given `n_rows`, the row count of `left`. Otherwise Spark chooses the
    join strategy.
    """

    def join(left_df: DataFrame, right_df: DataFrame, on: list[str]) -> DataFrame:
        if n_rows is None:
            return left_df.join(right_df, on, how)
        return join_shuffled(left_df, right_df, on, n_rows, how)

    keys = list(keys)
    if hot_keys is None:
        return join(left, right, keys)
    n_salts = F.coalesce("_salts", F.lit(1))
    # The partition ID spreads duplicate rows and, unlike a random salt, is stable across retries.
    salt = F.pmod(F.xxhash64(*left.columns) % n_salts + F.spark_partition_id(), n_salts)
    salted, replicated = (
        side.join(F.broadcast(hot_keys), keys, "left").select(
            *side.columns, expr.alias("_salt")
        )
        for side, expr in (
            (left, salt),
            (right, F.explode(F.sequence(F.lit(0), n_salts - 1))),
        )
    )
    return join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def join_shuffled(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    n_rows: int,
    how: JoinType = "inner",
) -> DataFrame:
    """Join about `n_rows` rows without broadcasting either side, regardless of file size.

    A shuffle hash join avoids sorting a large `left`. Its hash table cannot spill, so it is used
    only if every partition of `right` is measured to be small. The fallback is a sort-merge join.
    """
    spark, keys = left.sparkSession, list(keys)
    n_partitions = estimate_num_partitions(spark, n_rows + right.count())
    if n_partitions is None:
        return left.join(right.hint("merge"), keys, how)
    partition_sizes = right.groupBy(F.pmod(F.hash(*keys), F.lit(n_partitions))).count()
    n_values = (partition_sizes.agg(F.max("count")).first()[0] or 0) * len(
        right.columns
    )
    strategy = (
        "shuffle_hash"
        if n_values <= HASHED_COLUMNS * get_rows_per_task(spark)
        else "merge"
    )
    left, right = (side.repartition(n_partitions, *keys) for side in (left, right))
    return left.join(right.hint(strategy), keys, how)
