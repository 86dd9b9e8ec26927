"""Train, validation and test splits with exact sizes.

`randomSplit` gives only approximate sizes and depends on partitioning, and numbering all rows
requires a global sort. Instead, each row gets a seeded hash of its content. A few histogram
passes then find the two hash thresholds that have exactly the target row counts below them,
and each row is assigned to a split by comparing its hash with those thresholds.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormsieve.operators.sizing import (
    collect_at_most,
    get_max_chunks,
    get_rows_per_task,
)
from stormsieve.sources.scratch import stored

TRAIN = "train"
VALIDATE = "validate"
VALIDATION = "validation"
TEST = "test"
# Random and chronological splits: names, cumulative boundaries of the first two splits, and seed.
DEFAULT_SPLITS = (TRAIN, VALIDATE, TEST)
DEFAULT_SPLIT_BOUNDARIES = (Fraction("0.6"), Fraction("0.8"))
DEFAULT_SPLIT_SEED = 123
# Stratified splits: names, test fraction, validation fraction of the remaining rows, and seed.
STRATIFIED_SPLITS = (TRAIN, VALIDATION, TEST)
STRATIFIED_FRACTIONS = (Fraction("0.2"), Fraction("0.1875"))
STRATIFIED_SEED = 42

HASH_BITS = 60
BITS_PER_PASS = 12
# Rehash all rows if a collision spans a boundary: about once in a million trillion-row splits.
MAX_HASH_ATTEMPTS = 3
# Enough for both split boundaries of 64 labels.
MAX_BUCKETS = 2 * 64 * 2**BITS_PER_PASS
# Rows with up to this many copies are exploded without repartitioning.
HIGH_DUPLICATE_THRESHOLD = 16

SplitFractions = tuple[Fraction, Fraction]


class SplitSizes(NamedTuple):
    """Row count of each split."""

    train: int
    validation: int
    test: int


SplitAllocator = Callable[[Mapping[int, int]], dict[int, SplitSizes]]


def in_split(name: str) -> Column:
    """Return a predicate that matches rows in the named split."""
    return F.col("split_name") == name


def compute_split_sizes(
    n_rows: int, boundaries: SplitFractions = DEFAULT_SPLIT_BOUNDARIES
) -> SplitSizes:
    """Compute split sizes from two cumulative fractions, rounding each boundary down."""
    train_end, validation_end = (
        math.floor(n_rows * boundary) for boundary in boundaries
    )
    return SplitSizes(train_end, validation_end - train_end, n_rows - validation_end)


def compute_stratified_sizes(
    counts: Mapping[int, int], fractions: SplitFractions = STRATIFIED_FRACTIONS
) -> dict[int, SplitSizes]:
    """Compute split sizes per label, allocating test rows first and validation from the rest."""
    test = _allocate_by_largest_remainder(counts, fractions[0])
    remaining = {label: n - test[label] for label, n in counts.items()}
    validation = _allocate_by_largest_remainder(remaining, fractions[1])
    return {
        label: SplitSizes(n - validation[label], validation[label], test[label])
        for label, n in remaining.items()
    }


def split_exact(
    df: DataFrame,
    seed: int = DEFAULT_SPLIT_SEED,
    boundaries: SplitFractions = DEFAULT_SPLIT_BOUNDARIES,
) -> DataFrame:
    """Add a random `split_name`. No key is required: duplicate rows are assigned independently."""
    numbered_df = _number_duplicates(df)

    def allocate_sizes(counts: Mapping[int, int]) -> dict[int, SplitSizes]:
        return {
            stratum: compute_split_sizes(n, boundaries) for stratum, n in counts.items()
        }

    split_col = _build_random_split_column(
        numbered_df, ["_row", "_copy"], F.lit(0), allocate_sizes, DEFAULT_SPLITS, seed
    )
    return numbered_df.select(*df.columns, split_col.alias("split_name"))


def split_stratified(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str = "label",
    seed: int = STRATIFIED_SEED,
    fractions: SplitFractions = STRATIFIED_FRACTIONS,
) -> DataFrame:
    """Add a random `split_name`, stratified by an integer label.

    `key_cols` must uniquely identify each row. The input is materialized in a columnar format, so
    the histogram passes benefit from column pruning and the result is cheap to read again.
    """
    df = stored(df)

    def allocate_sizes(counts: Mapping[int, int]) -> dict[int, SplitSizes]:
        return compute_stratified_sizes(counts, fractions)

    split_col = _build_random_split_column(
        df, key_cols, F.col(label_col), allocate_sizes, STRATIFIED_SPLITS, seed
    )
    return df.withColumn("split_name", split_col)


def split_chronologically(
    df: DataFrame,
    date_col: str,
    days: Sequence[int],
    boundaries: SplitFractions = DEFAULT_SPLIT_BOUNDARIES,
) -> DataFrame:
    """Add `split_name` by date, assigning the earliest days to train and the latest to test.

    `days` is the result of `collect_distinct_days`. Rows with a null date get a null split.
    """
    if not days:
        return df.withColumn("split_name", F.lit(None).cast("string"))
    sizes = compute_split_sizes(len(days), boundaries)
    start_days = [*days, days[-1] + 1]
    thresholds = [
        F.lit(start_days[sizes.train]),
        F.lit(start_days[sizes.train + sizes.validation]),
    ]
    return df.withColumn(
        "split_name",
        _assign_split_name(F.unix_date(date_col), thresholds, DEFAULT_SPLITS),
    )


def _allocate_by_largest_remainder(
    counts: Mapping[int, int], fraction: Fraction
) -> dict[int, int]:
    """Allocate a fraction of all rows, rounded up, across labels. Ties go to the lower label."""
    total = sum(counts.values())
    target_size = math.ceil(total * fraction)
    quotas = {
        label: Fraction(n * target_size, total or 1) for label, n in counts.items()
    }
    allocation = {label: math.floor(quota) for label, quota in quotas.items()}
    by_remainder = sorted(
        counts, key=lambda label: (allocation[label] - quotas[label], label)
    )
    for label in by_remainder[: target_size - sum(allocation.values())]:
        allocation[label] += 1
    return allocation


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add a content hash `_row` and a duplicate index `_copy`, independent of row order.

    Duplicates are counted and then exploded back into rows. Heavily duplicated rows are exploded
    in blocks distributed across tasks to avoid skew.
    """
    block_size = max(get_rows_per_task(df.sparkSession), HIGH_DUPLICATE_THRESHOLD)
    n_copies = F.col("_copies")
    block_start = F.col("_first")
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    counts_df = stored(counts_df.withColumn("_row", content_hash(df.columns)))
    blocks_df = counts_df.withColumn("_first", F.lit(1).cast("long"))
    n_skewed_rows = (
        counts_df.filter(n_copies > HIGH_DUPLICATE_THRESHOLD)
        .agg(F.sum(n_copies))
        .first()[0]
        or 0
    )
    if n_skewed_rows > block_size:
        block_starts = F.explode(F.sequence(block_start, n_copies, F.lit(block_size)))
        skewed_df = blocks_df.filter(n_copies > HIGH_DUPLICATE_THRESHOLD).withColumn(
            "_first", block_starts
        )
        n_partitions = min(
            math.ceil(n_skewed_rows / block_size), get_max_chunks(df.sparkSession)
        )
        skewed_df = skewed_df.repartition(n_partitions, "_row", "_first")
        blocks_df = blocks_df.filter(n_copies <= HIGH_DUPLICATE_THRESHOLD).unionByName(
            stored(skewed_df)
        )
    copy_indices = F.sequence(
        block_start, F.least(n_copies, block_start + block_size - 1)
    )
    return blocks_df.select(*df.columns, "_row", F.explode(copy_indices).alias("_copy"))


def content_hash(columns: Sequence[str]) -> Column:
    """Return a null-aware hash. Spark's skips nulls, so (null, 5) and (5, null) would collide."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def _build_random_split_column(
    df: DataFrame,
    key_cols: Sequence[str],
    stratum: Column,
    allocate_sizes: SplitAllocator,
    split_names: Sequence[str],
    seed: int,
) -> Column:
    for attempt in range(MAX_HASH_ATTEMPTS):
        full_hash = F.xxhash64(F.lit(seed), F.lit(attempt), content_hash(key_cols))
        row_hash = F.shiftrightunsigned(full_hash, 64 - HASH_BITS)
        thresholds = _find_split_thresholds(
            df.select(stratum.alias("stratum"), row_hash.alias("draw")), allocate_sizes
        )
        if thresholds is not None:
            return _assign_split_name(
                row_hash,
                [
                    _threshold_for_stratum(stratum, by_stratum)
                    for by_stratum in thresholds
                ],
                split_names,
            )
    raise ValueError(f"The columns {list(key_cols)} do not tell all rows apart.")


def _find_split_thresholds(
    hashes_df: DataFrame, allocate_sizes: SplitAllocator
) -> list[dict[int, int]] | None:
    """Find both hash thresholds per stratum, each with exactly the target row count below it.

    Each pass refines the histogram by 12 more leading bits, within the buckets that still contain
    a boundary. A trillion rows take four passes. Return None if a hash collision spans a boundary.
    """
    shift = HASH_BITS - BITS_PER_PASS
    buckets = _count_buckets(hashes_df, shift)
    sizes = allocate_sizes(
        {stratum: counts.total() for (stratum, _), counts in buckets.items()}
    )
    pending = [
        (boundary_index, stratum, 0, rank)
        for stratum, size in sizes.items()
        for boundary_index, rank in enumerate(
            (size.train, size.train + size.validation)
        )
    ]
    thresholds = [{}, {}]
    while True:
        next_pending = []
        for boundary_index, stratum, prefix, rank in pending:
            bucket, rank = _find_bucket_for_rank(buckets[stratum, prefix], rank)
            if rank == 0:
                thresholds[boundary_index][stratum] = bucket << shift
            else:
                next_pending.append((boundary_index, stratum, bucket, rank))
        if not next_pending:
            return thresholds
        if shift == 0:
            return None
        pending = next_pending
        in_pending_bucket = F.shiftright("draw", shift).isin(
            [prefix for _, _, prefix, _ in pending]
        )
        shift -= BITS_PER_PASS
        buckets = _count_buckets(hashes_df.filter(in_pending_bucket), shift)


def _count_buckets(hashes_df: DataFrame, shift: int) -> dict[tuple[int, int], Counter]:
    """Count rows per bucket, keyed by stratum and the parent bucket from the previous pass."""
    counts_df = hashes_df.groupBy("stratum", F.shiftright("draw", shift)).count()
    buckets = defaultdict(Counter)
    for stratum, bucket, n in collect_at_most(
        counts_df, MAX_BUCKETS, "pairs of label and bucket"
    ):
        buckets[stratum, bucket >> BITS_PER_PASS][bucket] = n
    return buckets


def _find_bucket_for_rank(counts: Counter, rank: int) -> tuple[int, int]:
    """Return the bucket containing the zero-based `rank` and the row offset within that bucket."""
    for bucket in sorted(counts):
        if rank < counts[bucket]:
            return bucket, rank
        rank -= counts[bucket]
    return max(counts) + 1, 0


def _threshold_for_stratum(stratum: Column, thresholds: Mapping[int, int]) -> Column:
    cases = (F.when(stratum == key, threshold) for key, threshold in thresholds.items())
    return F.coalesce(*cases, F.lit(0))


def _assign_split_name(
    value: Column, thresholds: Sequence[Column], split_names: Sequence[str]
) -> Column:
    return (
        F.when(value < thresholds[0], split_names[0])
        .when(value < thresholds[1], split_names[1])
        .when(value.isNotNull(), split_names[2])
    )
