"""Size checks for choosing between a cheap query plan and one that scales to any input size."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stormsieve.errors import TooLargeError
from stormsieve.session import setting

ROWS_PER_TASK_SETTING = "spark.stormsieve.rowsPerTask"
ROWS_PER_PARTITION_SETTING = "spark.stormsieve.rowsPerPartition"
BROADCAST_BYTES_SETTING = "spark.stormsieve.broadcastBytes"
MAX_COLUMNS_SETTING = "spark.stormsieve.maxColumns"
BYPASS_MERGE_THRESHOLD_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
DEFAULT_ROWS_PER_TASK = 1_000_000
DEFAULT_ROWS_PER_PARTITION = 2_000_000
DEFAULT_BROADCAST_BYTES = 16 * 2**20
DEFAULT_MAX_COLUMNS = 131_072
DEFAULT_BYPASS_MERGE_THRESHOLD = 200
# Partitions may exceed their target row count by this factor to avoid buffered shuffle writes.
PARTITION_OVERSIZE_FACTOR = 3
FIELD_BYTES = 8
CHUNKS_PER_PARTITION = 8
REPARTITION_BELOW_BYTES_PER_CORE = 3 * 2**20
MAX_DISTINCT_DAYS = 10_000 * 366


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a task should sort or buffer."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_max_columns(spark: SparkSession) -> int:
    """Return the column limit for wide tables and CSV files. Each column adds to the query plan."""
    return int(spark.conf.get(MAX_COLUMNS_SETTING, str(DEFAULT_MAX_COLUMNS)))


def get_max_chunks(spark: SparkSession) -> int:
    """Return the maximum number of chunks per group, enough to balance all shuffle partitions."""
    return CHUNKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and is huge if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_auto_broadcast(df: DataFrame) -> bool:
    """Whether Spark broadcasts a table of its own accord, under `autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a flat table in one pass and return whether it is small enough to broadcast."""
    varlen_cols = [name for name, dtype in df.dtypes if dtype in ("string", "binary")]
    fixed_bytes = F.lit(FIELD_BYTES * (len(df.columns) + 1))
    row_bytes = sum(
        (F.coalesce(F.octet_length(c), F.lit(0)) for c in varlen_cols), fixed_bytes
    )
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= int(max_bytes)


def safe_to_broadcast(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether Spark would broadcast `df` and its join keys fit the broadcast limit.

    The optimizer scales the file size by the fraction of columns read. For a few columns of a
    wide, highly compressed table, that can underestimate the in-memory size by a factor of 100.
    """
    return is_auto_broadcast(df) and fits_broadcast(df.select(*keys))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return the shuffle partition count for `n_rows` rows, or None if Spark's default suffices.

    Above `bypassMergeThreshold` partitions, a task buffers all its shuffle output, and one split of
    a narrow table has tens of millions of rows. Moderately larger partitions use far less memory.
    """
    target_rows = int(
        spark.conf.get(ROWS_PER_PARTITION_SETTING, str(DEFAULT_ROWS_PER_PARTITION))
    )
    cores = spark.sparkContext.defaultParallelism
    if n_rows <= target_rows * min(
        cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    ):
        return None
    needed = cores * math.ceil(n_rows / target_rows / cores)
    conf = spark.sparkContext.getConf()
    limit = int(
        conf.get(BYPASS_MERGE_THRESHOLD_SETTING, str(DEFAULT_BYPASS_MERGE_THRESHOLD))
    )
    return (
        limit
        if max(cores, needed / PARTITION_OVERSIZE_FACTOR) <= limit < needed
        else needed
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with `n_rows` to bound partition size."""
    n_partitions = estimate_num_partitions(df.sparkSession, n_rows)
    return (
        df.repartition(n_partitions, *keys) if n_partitions else df.repartition(*keys)
    )


def scaled_shuffle_partitions(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Temporarily raise the number of shuffle partitions to suit `n_rows` rows.

    Unlike `repartition_by_keys`, this allows partial aggregation before the shuffle.
    """
    key = "spark.sql.shuffle.partitions"
    n_partitions = estimate_num_partitions(spark, n_rows)
    if n_partitions is None or n_partitions <= int(spark.conf.get(key)):
        return nullcontext()
    return setting(spark, key, str(n_partitions))


def find_large_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the groups that exceed the per-task row limit, with their `count`."""
    return (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > get_rows_per_task(df.sparkSession))
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input files are too small to give each core a split.

    Only worthwhile before expensive per-row work. Large tables and streams are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or estimate_size_bytes(df) >= cores * REPARTITION_BELOW_BYTES_PER_CORE
    ):
        return df
    return df.repartition(cores) if len(df.inputFiles()) < cores else df


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising `TooLargeError` rather than truncating if they exceed `limit`."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooLargeError(f"There are more than {limit:,} {description}.")
    return rows


def collect_distinct_days(df: DataFrame, date_col: str) -> list[int]:
    """Return the sorted distinct dates in a column, as days since the Unix epoch."""
    days = df.select(F.unix_date(date_col)).dropna().distinct()
    return sorted(
        day for (day,) in collect_at_most(days, MAX_DISTINCT_DAYS, "distinct dates")
    )
