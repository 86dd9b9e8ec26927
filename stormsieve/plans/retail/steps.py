"""Individual steps of the demand study, runnable in isolation to inspect their output.

Steps from the train/validation/test split onward cover all items, whereas the full study only
covers the best sellers.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.functions.sales import is_weekend, log_units, season, weekday_number
from stormsieve.functions.text import to_number, trim
from stormsieve.functions.weather import (
    TRACE_INCHES,
    TRACE_MEASURES,
    is_raining,
    is_reported,
    is_trace,
    reading,
)
from stormsieve.operators import linear, trees
from stormsieve.operators.imputation import fill_missing, medians
from stormsieve.operators.joins import skew_join
from stormsieve.operators.ordered import with_rank
from stormsieve.operators.splits import TEST, TRAIN, VALIDATE, in_split, split_exact
from stormsieve.plans.retail.features import FEATURED_ITEM, item_days
from stormsieve.plans.retail.models import aggregate_item_cells
from stormsieve.plans.retail.quality import PREVIEW_ROWS, register_views
from stormsieve.plans.retail.sellers import (
    TOP_K,
    best_seller_order,
    sum_units_by_item,
    filter_to_best_sellers,
)
from stormsieve.plans.retail.study import (
    FittedStudy,
    SplitSales,
    build_median_table,
    missing_counts,
)
from stormsieve.plans.retail.tables import (
    ITEM,
    JOINED_SALE_COLUMNS,
    PREDICTORS,
    SALE_COLUMNS,
    STATION_DAY,
    TARGET,
    RetailTables,
    with_features,
)
from stormsieve.sources.scratch import checkpoint_rows
from stormsieve.sources.tables import read_table


def table_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Register the source tables as views and query their row and column counts with SQL."""
    count_queries = (
        f"SELECT '{name}' AS table_name, count(*) AS n_rows, {len(table.columns)} AS n_columns "
        f"FROM {name}"
        for name, table in register_views(spark, source).items()
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def first_sales(spark: SparkSession, source: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return a deterministic preview of the first `n` sales by date, store, item and units."""
    return (
        read_table(spark, source, "daily_units")
        .orderBy(*map(F.asc_nulls_last, SALE_COLUMNS))
        .limit(n)
    )


def sales_of_items(
    spark: SparkSession, source: str, items: Sequence[int] | None = None
) -> DataFrame:
    """Filter sales to `items` (default: the best sellers) using predicate pushdown."""
    return filter_to_best_sellers(RetailTables.read(spark, source), items).sales


def sales_of_top_items(spark: SparkSession, source: str, k: int = TOP_K) -> DataFrame:
    """Find the `k` best sellers and filter sales to them in a single lazy plan."""
    sales = read_table(spark, source, "daily_units")
    top_items = sum_units_by_item(sales).orderBy(best_seller_order()).limit(k)
    return sales.join(F.broadcast(top_items), ITEM, "left_semi").select(SALE_COLUMNS)


def sales_with_stations(spark: SparkSession, source: str) -> DataFrame:
    """Join each sale to its store's weather station."""
    sales, stations = (
        read_table(spark, source, name) for name in ("daily_units", "store_stations")
    )
    return skew_join(sales, stations, ["store_nbr"]).select(JOINED_SALE_COLUMNS)


def sales_with_reports(spark: SparkSession, source: str) -> DataFrame:
    """Join each sale to its station's raw weather report for that day."""
    joined = RetailTables.read(spark, source).joined()
    return joined.select(*SALE_COLUMNS, *joined.drop(*SALE_COLUMNS).columns)


def sales_with_temperature(
    spark: SparkSession, source: str, item: int = FEATURED_ITEM
) -> DataFrame:
    """Return the input to an item's daily series: its joined sales that have a raw temperature."""
    joined = (
        RetailTables.read(spark, source).sales_where(F.col("item_nbr") == item).joined()
    )
    return joined.filter(is_reported(F.col("tavg"))).select(
        *JOINED_SALE_COLUMNS, "tavg"
    )


def item_days_in_order(spark: SparkSession, source: str) -> DataFrame:
    """Return the daily series of all items, sorted by date and item and numbered in `row_no`."""
    daily_series = item_days(RetailTables.read(spark, source)).drop("n_temperatures")
    return with_rank(daily_series, [], ["cal_date", "item_nbr"], "row_no").orderBy(
        "row_no"
    )


def traces_replaced(spark: SparkSession, source: str) -> DataFrame:
    """Return snow and rain as trimmed strings, replacing the trace marker with `TRACE_INCHES`."""
    cleaned_columns = (
        F.when(is_trace(name), str(TRACE_INCHES))
        .otherwise(trim(F.col(name)))
        .alias(name)
        for name in TRACE_MEASURES
    )
    return read_table(spark, source, "station_weather").select(
        *STATION_DAY, *cleaned_columns
    )


def temperatures_as_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Return each weather report's raw temperature and its parsed numeric value."""
    raw_tavg = F.col("tavg")
    weather = read_table(spark, source, "station_weather")
    return weather.select(
        *STATION_DAY, raw_tavg.alias("raw_tavg"), to_number(raw_tavg).alias("tavg")
    )


def rain_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return each weather report's cleaned precipitation and the derived rain flag."""
    weather = read_table(spark, source, "station_weather")
    cleaned = weather.select(*STATION_DAY, reading("preciptotal"))
    return cleaned.withColumn("is_raining", is_raining(F.col("preciptotal")))


def sale_weekdays(spark: SparkSession, source: str) -> DataFrame:
    """Add the day of the week to each sale."""
    return _read_sales_with_features(
        spark, source, weekday_number=weekday_number(F.col("cal_date"))
    )


def sale_weekends(spark: SparkSession, source: str) -> DataFrame:
    """Add a weekend flag to each sale."""
    return _read_sales_with_features(
        spark, source, is_weekend=is_weekend(F.col("cal_date"))
    )


def sale_seasons(spark: SparkSession, source: str) -> DataFrame:
    """Add the month and season to each sale."""
    date = F.col("cal_date")
    return _read_sales_with_features(
        spark, source, month_number=F.month(date), season=season(date)
    )


def sales_on_log_scale(spark: SparkSession, source: str) -> DataFrame:
    """Add log-transformed units to each sale."""
    return _read_sales_with_features(spark, source, units_log=log_units(F.col("units")))


def measure_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return each cleaned measure's data type and null count over the joined sales."""
    return missing_counts(RetailTables.read(spark, source).cleaned().joined())


def learned_medians(spark: SparkSession, source: str) -> DataFrame:
    """Compute each measure's median on the training split, a random 60% of the joined sales."""
    return build_median_table(
        spark, SplitSales(RetailTables.read(spark, source)).training_medians()
    )


def filled_sales(spark: SparkSession, source: str) -> DataFrame:
    """Randomly split the joined sales and impute missing measures with their training medians."""
    sales = SplitSales(RetailTables.read(spark, source))
    return fill_missing(sales.rows(), sales.training_medians())


def item_subsets(spark: SparkSession, source: str) -> DataFrame:
    """Return each item's training and validation rows. The test split is held out."""
    rows = _build_model_rows(spark, source).filter(~in_split(TEST))
    return rows.select(*ITEM, "split_name", *PREDICTORS, TARGET)


def linear_model_reports(spark: SparkSession, source: str) -> DataFrame:
    """Return each item's coefficient tests joined to its model's fit statistics."""
    cells = checkpoint_rows(
        aggregate_item_cells(RetailTables.read(spark, source).observations(), "units")
    )
    models = checkpoint_rows(linear.fit_cells(cells, ITEM, PREDICTORS))
    fit_stats = linear.fit_summaries(cells, models, ITEM, PREDICTORS).drop("n_rows")
    return linear.coefficient_tests(models, ITEM, PREDICTORS).join(
        fit_stats, ITEM, "left"
    )


def tree_rules(spark: SparkSession, source: str) -> DataFrame:
    """List each item's tree nodes with a readable decision `rule`, row share and mean target."""
    cells = aggregate_item_cells(RetailTables.read(spark, source).observations())
    conditions = (
        F.when(
            F.abs(bound_column) < math.inf,
            F.concat(F.lit(f"{name} {sign} "), bound_column),
        )
        for name in PREDICTORS
        for sign, bound_column in ((">=", f"{name}_from"), ("<", f"{name}_below"))
    )
    return trees.fit_trees(cells, ITEM, PREDICTORS).select(
        *ITEM,
        "node_id",
        F.concat_ws(" and ", *conditions).alias("rule"),
        F.col("split_on").isNull().alias("is_leaf"),
        (F.col("n_rows") / F.col("root_rows")).alias("row_share"),
        "mean_y",
    )


def validation_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Score each validation row with its item's linear model and regression tree."""
    study = FittedStudy(_build_model_rows(spark, source))
    rows = study.rows.filter(in_split(VALIDATE)).select(
        *SALE_COLUMNS, *PREDICTORS, TARGET
    )
    rows = linear.predict(rows, study.lines, ITEM, PREDICTORS, "linear_prediction")
    return trees.predict(rows, study.nodes, ITEM, PREDICTORS, "tree_prediction").drop(
        "cp"
    )


def validation_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each item's validation R-squared for both models."""
    return FittedStudy(_build_model_rows(spark, source)).comparison()


def best_seller_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Return the study's final model comparison with display labels, without writing any output."""
    rows = SplitSales(filter_to_best_sellers(RetailTables.read(spark, source))).rows()
    return (
        FittedStudy(_impute_temperature(rows))
        .comparison()
        .select(
            F.concat(F.lit("Product "), "item_nbr").alias("product"),
            F.col("linear_r2").alias("linear_regression_r2"),
            F.col("tree_r2").alias("decision_tree_r2"),
        )
    )


def _read_sales_with_features(
    spark: SparkSession, source: str, **features: Column
) -> DataFrame:
    return read_table(spark, source, "daily_units").withColumns(features)


def _build_model_rows(spark: SparkSession, source: str) -> DataFrame:
    """Build a model table for all items, with only the two weather measures the models need."""
    demand = (
        RetailTables.read(spark, source)
        .demand()
        .select(*SALE_COLUMNS, "tavg", "preciptotal")
    )
    return _impute_temperature(with_features(split_exact(demand)))


def _impute_temperature(rows: DataFrame) -> DataFrame:
    return fill_missing(rows, medians(rows.filter(in_split(TRAIN)), ["tavg"]))
