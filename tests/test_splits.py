"""Test that splits preserve all rows, have exact sizes, are unbiased, and ignore partitioning."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from stormsieve.operators.sizing import collect_distinct_days
from stormsieve.operators.splits import (
    split_exact,
    split_chronologically,
    split_stratified,
    compute_stratified_sizes,
)
from stormsieve.plans.retail.features import split_sales
from stormsieve.plans.telemetry.samples import split_samples
from stormsieve.sources.tables import create_literal_table, read_table
from tests.support import assert_rows, assert_same_rows, run_named_sql


def get_split_sizes(df, split_names=("train", "validate", "test")) -> tuple[int, ...]:
    counts = dict(df.groupBy("split_name").count().collect())
    assert set(counts) <= set(split_names)
    return tuple(counts.get(name, 0) for name in split_names)


@pytest.mark.parametrize(
    ("n", "expected"),
    [
        (0, (0, 0, 0)),
        (1, (0, 0, 1)),
        (2, (1, 0, 1)),
        (11, (6, 2, 3)),
        (50_001, (30_000, 10_000, 10_001)),
    ],
)
def test_split_exact_returns_expected_sizes(spark, n, expected):
    assert get_split_sizes(split_exact(spark.range(n))) == expected


def test_split_sales_preserves_rows_and_is_independent_of_partitioning(
    spark, odd_source, request
):
    sales_df = read_table(spark, odd_source, "daily_units")
    split_df = split_sales(spark, odd_source)
    n = sales_df.count()
    assert_same_rows(split_df.drop("split_name"), sales_df)
    assert get_split_sizes(split_df) == (
        n * 3 // 5,
        n * 4 // 5 - n * 3 // 5,
        n - n * 4 // 5,
    )
    assert not split_exact(sales_df, seed=124).exceptAll(split_df).isEmpty()
    request.getfixturevalue("tiny_limits")
    assert_same_rows(
        split_exact(sales_df.repartition(5).sortWithinPartitions("units")), split_df
    )


def test_split_exact_is_unbiased_with_duplicates_and_nulls(spark):
    nullable_id = F.when(F.col("id") % 3 > 0, F.col("id"))
    df = spark.range(30_000).select(
        (nullable_id % 7).alias("group"), nullable_id.alias("number")
    )
    train_fraction = F.avg((F.col("split_name") == "train").cast("int"))
    for _, n, fraction in (
        split_exact(df).groupBy("group").agg(F.count("*"), train_fraction).collect()
    ):
        assert abs(fraction - 0.6) < 3 / math.sqrt(n)


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ({0: 900, 1: 100}, {0: (585, 135, 180), 1: (65, 15, 20)}),
        ({0: 2, 1: 2}, {0: (1, 0, 1), 1: (1, 1, 0)}),
        ({0: 15}, {0: (9, 3, 3)}),
        ({1: 1}, {1: (0, 0, 1)}),
        ({}, {}),
    ],
)
def test_compute_stratified_sizes(counts, expected):
    assert compute_stratified_sizes(counts) == expected


def test_split_samples_matches_stratified_sizes(spark, source):
    samples = run_named_sql(source, "dedup_samples")
    split_df = split_samples(spark, source)
    assert_rows(
        split_df.drop("split_name"), zip(samples["sample_id"], samples["label"])
    )
    for label, expected_sizes in compute_stratified_sizes(
        Counter(samples["label"])
    ).items():
        assert (
            get_split_sizes(
                split_df.where(f"label = {label}"), ("train", "validation", "test")
            )
            == expected_sizes
        )


def test_split_stratified_is_independent_of_row_position_and_partitioning(spark):
    df = spark.range(20_000).withColumn("label", (F.col("id") % 10 == 0).cast("int"))
    split_df = split_stratified(df, ["id"])
    assert_same_rows(split_stratified(df.repartition(3), ["id"]), split_df)
    is_train = split_df.orderBy("id").toPandas()["split_name"] == "train"
    assert (is_train.rolling(1000).mean() - 0.65).abs().max() < 3 / math.sqrt(1000)


def test_split_stratified_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="do not tell all rows apart"):
        split_stratified(spark.range(50).withColumn("label", F.lit(0)), ["label"])


def test_split_chronologically_sizes_splits_by_distinct_days(spark):
    days = [date(2024, 1, day) for day in (1, 1, 1, 2, 9, 20, 31)] + [None]
    expected_splits = ["train"] * 5 + ["validate", "test", None]
    df = create_literal_table(spark, [(day,) for day in days], "day date")
    assert_rows(
        split_chronologically(df, "day", collect_distinct_days(df, "day")),
        zip(days, expected_splits),
    )
