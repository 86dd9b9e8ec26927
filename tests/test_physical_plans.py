"""Test the physical plan properties that determine whether a job scales to large tables."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stormsieve.operators.sizing import (
    BROADCAST_BYTES_SETTING,
    ROWS_PER_PARTITION_SETTING,
    estimate_num_partitions,
)
from stormsieve.plans.reports import discover_reports
from stormsieve.plans.retail.forecast import forecast_demand, save_demand_models
from stormsieve.plans.retail.study import SplitSales
from stormsieve.plans.retail.tables import RetailTables
from stormsieve.session import setting
from stormsieve.sources.tables import stream_table
from stormsieve.streaming.retail import maintain_item_days
from tests.support import assert_same_rows, get_physical_plan, write_source

REPORTS = discover_reports()


@pytest.fixture
def plans_of(spark, odd_source, monkeypatch):
    """Return a function that runs a report and lists its intermediate and final physical plans."""
    plans = []

    def patch_action(cls, method_name, get_df):
        original_action = getattr(cls, method_name)

        def capture_plan(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, capture_plan)

    for method_name in ("checkpoint", "collect", "toArrow"):
        patch_action(type(spark.range(0)), method_name, lambda df: df)
    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)

    def run_report(report_name: str) -> list[str]:
        final_plan = get_physical_plan(REPORTS[report_name](spark, odd_source))
        return [*plans, final_plan]

    return run_report


def test_scans_use_item_filter_pushdown_and_column_pruning(spark, odd_source):
    plan = get_physical_plan(REPORTS["daily_sales_temperature"](spark, odd_source))
    assert "EqualTo(item_nbr,5)" in plan
    assert "ReadSchema: struct<station_nbr:bigint,cal_date:date,tavg:string>" in plan
    plan = get_physical_plan(REPORTS["retail_top_item_extract"](spark, odd_source))
    assert "In(item_nbr, [45,5,9])" in plan


def test_sales_are_shuffled_once_without_broadcast(spark, odd_source, tiny_limits):
    plan = get_physical_plan(REPORTS["demand_features"](spark, odd_source))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert sum("units#" in columns for columns in shuffle_inputs) == 1


def test_top_items_by_store_applies_group_limit_before_shuffle(spark, odd_source):
    assert "row_number(), 3, Partial" in get_physical_plan(
        REPORTS["top_items_by_store"](spark, odd_source)
    )


def test_deduplication_shuffles_fingerprints_not_features(spark, odd_source):
    plan = get_physical_plan(REPORTS["dedup_samples"](spark, odd_source))
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: hashpartitioning", plan
    )
    assert shuffle_inputs and not any(
        "apis#" in columns or "counts#" in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize(
    "name",
    ["parse_sparse_lines", "line_footprints", "dedup_samples", "label_conflicts"],
)
def test_lines_are_parsed_only_once(spark, odd_source, name):
    assert (
        get_physical_plan(REPORTS[name](spark, odd_source)).count("regexp_extract_all")
        == 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "demand_features",
        "split_sales",
        "item_outlier_days",
        "ols_by_store_item",
        "predict_linear",
        "dedup_samples",
        "pivot_sparse_wide",
    ],
)
def test_large_reports_avoid_python_udfs_cross_joins_and_single_partition(
    plans_of, name
):
    plans = plans_of(name)
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans)
    )
    assert "SinglePartition" not in plans[-1]


def test_tree_training_udf_receives_only_aggregated_rows(plans_of):
    *intermediate_plans, final_plan = plans_of("predict_tree")
    udf_inputs = re.findall(r"InArrow\nInput (.*)", "".join(intermediate_plans))
    assert udf_inputs and all(
        "n_rows#" in columns and "units#" not in columns for columns in udf_inputs
    )
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", final_plan
    )


@pytest.mark.parametrize("name", ["approx_profile_quantiles", "approx_best_sellers"])
def test_approximate_reports_avoid_python_udfs(plans_of, name):
    assert not re.search("EvalPython|InArrow|InPandas", "".join(plans_of(name)))


@pytest.mark.parametrize("name", ["learned_medians", "export_splits"])
def test_split_counts_prune_measure_and_feature_columns(plans_of, name):
    count_plans = [plan for plan in plans_of(name) if "stratum#" in plan]
    schemas = re.findall(r"ReadSchema: (.*)", "".join(count_plans))
    assert schemas and not re.search("tavg|apis|counts", "".join(schemas))


def test_training_medians_do_not_shuffle_measures_with_sales_rows(
    plans_of, tiny_limits
):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)", "".join(plans_of("learned_medians"))
    )
    assert shuffle_inputs and not any(
        "store_nbr#" in columns and "tavg#" in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize(
    "name", ["predict_linear", "predict_tree", "forward_validation_r2"]
)
def test_hot_key_detection_samples_sales_once(plans_of, tiny_limits, name):
    assert sum(") Sample" in plan for plan in plans_of(name)) == 1


def has_date_broadcast(plans: list[str]) -> bool:
    return bool(re.search(r"\) BroadcastExchange\nInput .*cal_date#", "".join(plans)))


@pytest.mark.parametrize(
    "name",
    [
        "factor_levels",
        "best_temperature_split",
        "mean_by_season",
        "boxplot_stats",
        "daily_sales_temperature",
        "mean_by_rain",
        "item_days_in_order",
    ],
)
def test_large_weather_table_is_not_broadcast_despite_small_file_size(
    spark, plans_of, name
):
    with setting(spark, BROADCAST_BYTES_SETTING, "1000"):
        assert not has_date_broadcast(plans_of(name))


def test_weather_join_partitions_scale_with_sales_volume(spark, tmp_path):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(400)]
    source = write_source(
        tmp_path,
        daily_units=[(day, 1, item, 3) for day in days for item in range(5)],
        store_stations=[(1, 1)],
        station_weather=[(1, day) for day in days],
    )
    expected = RetailTables.read(spark, source).joined().toArrow()
    rows_per_partition = len(expected) // 20
    with (
        setting(spark, BROADCAST_BYTES_SETTING, "1000"),
        setting(spark, ROWS_PER_PARTITION_SETTING, str(rows_per_partition)),
    ):
        joined_df = RetailTables.read(spark, source).joined()
        assert_same_rows(joined_df, expected)
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 3 * rows_per_partition


def test_partition_size_grows_up_to_3x_to_keep_bypass_merge_shuffle(spark):
    row_counts_millions = [160, 400, 880, 1200, 1600]
    assert [
        estimate_num_partitions(spark, n * 10**6) for n in row_counts_millions
    ] == [80, 200, 200, 200, 800]


def test_forecasts_are_written_without_shuffle(
    spark, odd_source, tmp_path, monkeypatch
):
    save_demand_models(spark, odd_source, str(tmp_path))
    expected = forecast_demand(spark, str(tmp_path), odd_source)
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_same_rows(forecast_demand(spark, str(tmp_path), odd_source), expected)
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    assert shuffle_inputs and not any(
        "item_nbr#" in columns and "cal_date#" in columns for columns in shuffle_inputs
    )


def test_quantile_estimates_do_not_broadcast_large_weather_table(
    spark, odd_source, plans_of
):
    with setting(spark, BROADCAST_BYTES_SETTING, "1000"):
        weighted_df = (
            RetailTables.read(spark, odd_source).cleaned(["tavg"]).weighted_reports()
        )
        assert not has_date_broadcast(
            [get_physical_plan(weighted_df), *plans_of("approx_profile_quantiles")]
        )


def test_store_models_shuffle_rows_instead_of_wider_partial_aggregates(plans_of):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)", plans_of("ols_by_store_item")[-1]
    )
    assert shuffle_inputs and not any("xAvg#" in columns for columns in shuffle_inputs)


def test_split_sales_weather_join_has_bounded_partition_size(spark, odd_source):
    with (
        setting(spark, BROADCAST_BYTES_SETTING, "1000"),
        setting(spark, ROWS_PER_PARTITION_SETTING, "200"),
    ):
        split_df = SplitSales(RetailTables.read(spark, odd_source)).rows()
    assert not has_date_broadcast([get_physical_plan(split_df)])
    assert split_df.rdd.getNumPartitions() >= split_df.count() / 200


def test_split_partitions_scale_with_sales_despite_small_weather_table(spark, tmp_path):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(20)]
    source = write_source(
        tmp_path,
        daily_units=[(day, 1, item, 3) for day in days for item in range(100)],
        store_stations=[(1, 1)],
        station_weather=[(1, day) for day in days],
    )
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, ROWS_PER_PARTITION_SETTING, "100"),
    ):
        split_df = SplitSales(RetailTables.read(spark, source))._sales
    rows_per_file = [
        n for _, n in split_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 2000 and max(rows_per_file) < 200
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_training_medians_do_not_broadcast_large_weather_table(spark, plans_of):
    with setting(spark, BROADCAST_BYTES_SETTING, "1000"):
        assert not has_date_broadcast(plans_of("learned_medians"))


def test_sales_stream_does_not_broadcast_large_weather_table(
    spark, odd_source, tmp_path, plans_of
):
    tables = RetailTables.read(spark, odd_source)
    input_dir = str(tmp_path / "inbox")
    tables.sales.write.parquet(input_dir)
    sales_stream = stream_table(spark, input_dir, "daily_units")
    with setting(spark, BROADCAST_BYTES_SETTING, "1000"):
        stream_tables = RetailTables(sales_stream, tables.stations, tables.weather)
        maintain_item_days(stream_tables, str(tmp_path / "job")).awaitTermination()
    *stream_plans, _ = plans_of("clean_weather")
    assert any("tavg#" in plan for plan in stream_plans) and not has_date_broadcast(
        stream_plans
    )
