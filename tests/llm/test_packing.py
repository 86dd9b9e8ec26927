"""Test bin packing against exhaustive search and naive best fit, and check piece placement."""

import math
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormsieve.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from stormsieve.llm.packing import pack
from stormsieve.session import setting
from stormsieve.sources.tables import create_literal_table
from tests.support import assert_same_rows


def compute_min_bin_count(sizes, capacity):
    @cache
    def solve(items):
        if not items:
            return 0, capacity
        candidates = (
            (size, *solve(items[:i] + items[i + 1 :])) for i, size in enumerate(items)
        )
        return min(
            (n_bins, load + size) if load + size <= capacity else (n_bins + 1, size)
            for size, n_bins, load in candidates
        )

    return solve(tuple(sorted(sizes)))[0]


def get_sorted_bin_loads(groups):
    return sorted(bins.load for bins in groups for _ in range(bins.count))


def assert_contiguous_sequences(packed_df, capacity):
    """Assert that sequences are contiguous and within capacity, and return their count."""
    lengths = Counter()
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values(), default=0) <= capacity
    )
    return len(lengths)


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, set_sizes = random.Random(0), Counter()
    for _ in range(400):
        sizes = [
            rng.randint(rng.choice([1, 5, 7]), 20) for _ in range(rng.randint(1, 9))
        ]
        fixed, remaining_counts = reduce_by_dominance(np.bincount(sizes, minlength=31))
        remaining = np.repeat(np.arange(31), remaining_counts).tolist()
        assert (
            sum(get_sorted_bin_loads(fixed)) + sum(remaining) == sum(sizes)
            and max(get_sorted_bin_loads(fixed), default=0) <= 30
        )
        assert len(get_sorted_bin_loads(fixed)) + compute_min_bin_count(
            remaining, 30
        ) == compute_min_bin_count(sizes, 30)
        set_sizes.update(len(bins.content) for bins in fixed)
    assert set(set_sizes) == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(1)
    for _ in range(200):
        sizes, bins = (
            rng.choices(rng.sample(range(1, 41), 6), k=rng.randint(1, 120)),
            [],
        )
        for size in sorted(sizes, reverse=True):
            if candidates := [load for load in bins if load + size <= 40]:
                bins.remove(max(candidates))
            bins.append(max(candidates, default=0) + size)
        assert get_sorted_bin_loads(
            best_fit_decreasing(np.bincount(sizes, minlength=41))
        ) == sorted(bins)


def test_plan_stays_compact_for_a_trillion_pieces():
    histogram = np.append(
        0, np.random.default_rng(0).integers(0, 10**12 // np.arange(20, 2068))
    )
    groups = sum(plan_bins(histogram), [])
    assert sum(len(bins.content) for bins in groups) < 50_000
    assert sum(bins.count * bins.load for bins in groups) == histogram @ np.arange(2049)


def test_pack_handles_skewed_lengths_and_duplicate_rows(spark, any_limits):
    rows = [
        (n % 150 or None, 0, 3 if n % 3 else 1 + n % 10, "old", "kept")
        for n in range(600)
    ]
    pieces_df = create_literal_table(
        spark, rows, "doc_id long, piece int, length long, offset string, key string"
    )
    packed_df = pack(pieces_df, 10)
    assert_same_rows(
        packed_df.select("doc_id", "piece", "length", "key"), pieces_df.drop("offset")
    )
    assert_contiguous_sequences(packed_df, 10)
    assert_same_rows(
        pack(pieces_df.repartition(7), 10).drop("doc_id"), packed_df.drop("doc_id")
    )


def test_identical_null_id_pieces_are_spread_across_partitions(spark, tiny_limits):
    pieces_df = spark.range(3000).selectExpr(
        "bigint(null) as doc_id", "0 as piece", "5L as length"
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        packed_df = pack(pieces_df, 10)
        partition_sizes = dict(
            packed_df.groupBy(F.spark_partition_id()).count().collect()
        )
    assert (
        sum(partition_sizes.values()) == 3000 and max(partition_sizes.values()) < 1200
    )
    assert assert_contiguous_sequences(packed_df, 10) == 1500


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack(
            create_literal_table(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            10,
        )
