"""Test the generic operators against NumPy on skewed data, where one key has most of the rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stormsieve.errors import TooLargeError
from stormsieve.operators.imputation import fill_missing, medians
from stormsieve.operators.joins import (
    GROUP_ROWS,
    skew_join,
    join_group_summary,
    filter_new_rows,
)
from stormsieve.operators.ordered import with_running_totals, with_rank
from stormsieve.operators.quantiles import (
    box_plots,
    count_column_values,
    compute_quantiles,
)
from stormsieve.operators.sizing import (
    BROADCAST_BYTES_SETTING,
    ROWS_PER_PARTITION_SETTING,
    collect_at_most,
)
from stormsieve.operators.sketches import estimate_quantiles, find_heavy_hitters
from stormsieve.session import setting
from stormsieve.sources.tables import create_literal_table
from tests.support import assert_rows, assert_same_rows, get_physical_plan


@pytest.fixture
def skewed() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    return pd.DataFrame(
        {
            "key": ["hot"] * 300 + ["warm"] * 50 + ["single"] + [None] * 60,
            "value": rng.normal(size=411),
            "weight": rng.integers(1, 9, 411),
        }
    )


def iter_sorted_groups(pdf: pd.DataFrame):
    for key, group in pdf.sort_values("value").groupby("key", dropna=False):
        yield key if isinstance(key, str) else None, group


def test_running_totals(spark, skewed, any_limits):
    expected = []
    for key, group in iter_sorted_groups(skewed):
        running_total, prev_value = 0, None
        for value, weight in zip(group["value"], group["weight"]):
            expected.append(
                (key, value, weight, running_total, group["weight"].sum(), prev_value)
            )
            running_total = running_total + weight
            prev_value = value
    df = spark.createDataFrame(skewed)
    assert_rows(
        with_running_totals(df, ["key"], ["value"], ["weight"], ["value"]), expected
    )


def test_global_rank(spark, any_limits):
    ranked_df = with_rank(spark.range(200), [], [F.desc("id")], "place")
    assert_rows(ranked_df, [(n, 200 - n) for n in range(200)])


def test_quantiles(spark, skewed, any_limits):
    probabilities = {"least": 0, "low": 0.1, "middle": 0.5, "high": 0.75, "most": 1}
    expected = []
    for key, group in iter_sorted_groups(skewed):
        values = np.repeat(group["value"], group["weight"])
        quantiles = np.quantile(values, list(probabilities.values()))
        expected.append((key, len(values), len(values), values.mean(), *quantiles))
    assert_rows(
        compute_quantiles(spark.createDataFrame(skewed), ["key"], probabilities),
        expected,
    )


def test_box_plot_stats_match_known_values(spark):
    df = create_literal_table(
        spark, [(n,) for n in (0, 0, 1, 2, 3, 100, None)], "units long"
    )
    stats_df = box_plots(count_column_values(df, ["units"]), ["column_name"])
    assert_rows(stats_df, [("units", 6, 0, 0.25, 1.5, 2.75, 3, 1)])


def test_median_imputation_averages_middle_values_and_fills_only_nulls(spark):
    df = create_literal_table(
        spark, [(n, None) for n in (1, 2, 3, 10, None)], "a double, b double"
    )
    column_medians = medians(df, ["a", "b"])
    assert column_medians == {"a": 2.5, "b": None}
    assert_rows(
        fill_missing(df, column_medians), [(n, None) for n in (1, 2, 3, 10, 2.5)]
    )


def test_join_group_summary_matches_each_row_once(spark, skewed, any_limits):
    df = spark.createDataFrame(skewed)
    summary_df = df.groupBy("key").agg(F.count("*").alias(GROUP_ROWS), F.max("value"))
    expected = [
        (key, value, weight, group["value"].max())
        for key, group in skewed.groupby("key")
        for value, weight in zip(group["value"], group["weight"])
    ]
    assert_rows(join_group_summary(df, summary_df, ["key"]), expected)


def test_skew_join_spreads_duplicate_rows_across_partitions(spark, tiny_limits):
    key = F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(0).alias("key")
    left_df = spark.range(3000, numPartitions=24).select(key)
    right_df = spark.range(0, 6000).select((F.col("id") % 3000).alias("key"), "id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = skew_join(left_df, right_df, ["key"])
        assert_same_rows(joined_df, left_df.join(right_df, "key"))
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_skew_join_handles_matched_and_unmatched_hot_keys(spark, any_limits, how):
    keys = [1] * 200 + [2] * 200 + [None] * 100 + list(range(20))
    left_df = create_literal_table(spark, enumerate(keys), "id long, key long")
    right_df = create_literal_table(
        spark, [(1, "a"), (1, "b"), (5, "c"), (77, "d")], "key long, tag string"
    )
    assert_same_rows(
        skew_join(left_df, right_df, ["key"], how=how),
        left_df.join(right_df, "key", how),
    )


def test_large_summary_join_shuffles_only_small_groups(spark):
    key = F.when(F.col("id") < 500, F.col("id")).when(
        F.col("id") > 600, F.col("id") % 3
    )
    df = spark.range(30_000).withColumn("key", key)
    summary_df = df.groupBy("key").agg(
        F.count("*").alias(GROUP_ROWS), F.max("id").alias("last")
    )
    with (
        setting(spark, BROADCAST_BYTES_SETTING, "1000"),
        setting(spark, ROWS_PER_PARTITION_SETTING, "1000"),
    ):
        joined_df = join_group_summary(df, summary_df, ["key"])
    assert_same_rows(joined_df, df.join(summary_df.drop(GROUP_ROWS), "key"))
    assert "BroadcastHashJoin LeftAnti" in get_physical_plan(joined_df)


def test_filter_new_rows_excludes_existing_keys(spark, any_limits):
    assert_rows(
        filter_new_rows(spark.range(97, 102), spark.range(100), ["id"]),
        [(100,), (101,)],
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(TooLargeError, match="more than 3 things"):
        collect_at_most(spark.range(4), 3, "things")


@pytest.mark.parametrize("share", [0.005, 0.05, 0.9])
def test_find_heavy_hitters_returns_exact_totals(spark, share):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        {"key": rng.zipf(1.3, 5000) % 900, "weight": rng.integers(1, 50, 5000)}
    )
    key_totals = pdf.groupby("key")["weight"].sum()
    result_df = find_heavy_hitters(
        spark.createDataFrame(pdf).repartition(3), "key", "weight", share
    )
    heavy_hitters = key_totals[key_totals >= share * key_totals.sum()]
    assert_rows(
        result_df,
        [(key, total, key_totals.sum()) for key, total in heavy_hitters.items()],
    )


def test_estimated_quantiles_are_within_rank_error_bound(spark):
    rng = np.random.default_rng(5)
    probabilities = [0.01, 0.25, 0.5, 0.9]
    pdf = pd.DataFrame(
        {"wide": rng.normal(size=4000), "weight": rng.integers(1, 9, 4000)}
    )
    pdf["crowded"], total_weight = 1e6 + pdf["wide"], pdf["weight"].sum()
    df = spark.createDataFrame(pdf).repartition(3)
    results = estimate_quantiles(
        df, ["wide", "crowded"], "weight", probabilities, 0.002
    )
    for column, (n_values, estimates) in results.items():
        assert n_values == total_weight and set(estimates) <= set(pdf[column])
        for p, estimate in zip(probabilities, estimates):
            assert (
                pdf["weight"][pdf[column] < estimate].sum()
                <= (p + 0.002) * total_weight
            )
            assert (
                pdf["weight"][pdf[column] <= estimate].sum()
                >= (p - 0.002) * total_weight
            )
