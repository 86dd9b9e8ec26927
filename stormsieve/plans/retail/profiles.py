"""Distribution profiles of units and weather measures, and outlier detection for sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.functions.numeric import snap_to_zero, sum_where
from stormsieve.functions.sales import log_units
from stormsieve.functions.weather import MEASURES
from stormsieve.operators.joins import join_group_summary
from stormsieve.operators.quantiles import (
    QUARTILES,
    box_plots,
    count_column_values,
    compute_iqr_fences,
    classify_outlier,
    compute_quantiles,
)
from stormsieve.operators.sketches import estimate_quantiles
from stormsieve.plans.retail.tables import (
    ITEM,
    SALE_COLUMNS,
    TARGET,
    RetailTables,
    has_target,
)
from stormsieve.sources.outputs import run_concurrently
from stormsieve.sources.scratch import checkpoint_rows
from stormsieve.sources.tables import create_literal_table, read_table

PROFILED_COLUMNS = ("units", *MEASURES)
QUARTILE_PERCENTS = (25, 50, 75)
FIVE_NUMBER_QUANTILES = {"min_value": 0, **QUARTILES, "max_value": 1}
SUMMARY_COLUMNS = ("min_value", "q1", "median_value", "mean_value", "q3", "max_value")
DIMENSION_COLUMNS = ("cal_date", "store_nbr", "item_nbr", "station_nbr", "codesum")
# Maximum rank error of an approximate quantile, as a fraction of the row count.
RANK_ERROR = 0.0005


def profile_value_counts(counts: DataFrame) -> DataFrame:
    """Compute each column's min, max, exact quartiles, mean and null count from value counts."""
    summary = compute_quantiles(counts, ["column_name"], FIVE_NUMBER_QUANTILES)
    return _add_empty_column_rows(
        summary, PROFILED_COLUMNS, ["n_rows", "n_values"]
    ).selectExpr(
        "column_name", "n_rows", "n_rows - n_values AS n_missing", *SUMMARY_COLUMNS
    )


def compute_units_box_plots(sales: DataFrame) -> DataFrame:
    """Compute box plot statistics for raw units and log units."""
    variables = ("units", TARGET)
    value_counts = sales.filter(has_target()).groupBy("units").count()
    counts_with_log_units = value_counts.withColumn(TARGET, log_units(F.col("units")))
    stats = box_plots(
        count_column_values(counts_with_log_units, variables, weight="count"),
        ["column_name"],
    )
    stats = _add_empty_column_rows(stats, variables, ["n_rows", "n_outliers"])
    return stats.withColumnRenamed("column_name", "variable_name")


def profile_columns(spark: SparkSession, source: str) -> DataFrame:
    """Summarise units and every weather measure over all joined sales."""
    tables = RetailTables.read(spark, source)
    unit_counts = count_column_values(tables.joined(), ["units"])
    measure_counts = count_column_values(
        tables.cleaned().weighted_reports(), MEASURES, weight="n_sales"
    )
    return profile_value_counts(unit_counts.unionByName(measure_counts))


def profile_date_key_text(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the date, key and weather code columns of all joined sales in a single pass.

    Dates are converted to days since the Unix epoch. Weather codes are compared as raw strings,
    and only counts are reported for them.
    """
    joined = RetailTables.read(spark, source).joined().select(*DIMENSION_COLUMNS)
    numeric_values = F.array(
        F.unix_date("cal_date"), *DIMENSION_COLUMNS[1:-1], F.lit(None)
    )
    text_value = F.when(
        F.col("place") == len(DIMENSION_COLUMNS) - 1, F.col("codesum")
    ).alias("text")
    counts = checkpoint_rows(
        joined.select("codesum", F.posexplode(numeric_values).alias("place", "number"))
        .groupBy("place", "number", text_value)
        .agg(F.count("*").alias("weight"))
        .withColumn("column_name", F.get(F.lit(list(DIMENSION_COLUMNS)), "place"))
        .withColumn("value", F.col("number").cast("double"))
    )
    is_missing = F.col("number").isNull() & F.col("text").isNull()
    count_stats = counts.groupBy("column_name").agg(
        sum_where(is_missing, F.col("weight")).alias("n_missing"),
        F.count_if(~is_missing).alias("n_distinct"),
    )
    summary = compute_quantiles(counts, ["column_name"], FIVE_NUMBER_QUANTILES).join(
        count_stats, "column_name"
    )
    return (
        create_literal_table(
            spark, joined.dtypes, "column_name string, data_type string"
        )
        .join(summary, "column_name", "left")
        .fillna(0, ["n_rows", "n_missing", "n_distinct"])
        .select(
            "column_name",
            "data_type",
            "n_rows",
            "n_missing",
            "n_distinct",
            *SUMMARY_COLUMNS,
        )
    )


def approx_profile_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles of units and every measure, with a rank error of at most 0.05%.

    Apart from the joins, only bounded-size histograms are shuffled. Nothing is sorted or persisted.
    """
    tables = RetailTables.read(spark, source)
    probabilities = [pct / 100 for pct in QUARTILE_PERCENTS]
    inputs = [
        (tables.joined(), ["units"], None),
        (tables.cleaned().weighted_reports(), MEASURES, "n_sales"),
    ]
    results = run_concurrently(
        spark, lambda args: estimate_quantiles(*args, probabilities, RANK_ERROR), inputs
    )
    rows = [
        (column, pct, n_values, estimate)
        for estimates_by_column in results
        for column, (n_values, estimates) in estimates_by_column.items()
        for pct, estimate in zip(QUARTILE_PERCENTS, estimates)
    ]
    return create_literal_table(
        spark, rows, "column_name string, pct int, n_values long, estimate double"
    )


def boxplot_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics of joined sales to compare raw and log-scale skew and outliers."""
    return compute_units_box_plots(RetailTables.read(spark, source).joined())


def item_outlier_days(spark: SparkSession, source: str) -> DataFrame:
    """Return sales whose log units fall outside their item's IQR fences."""
    sales = (
        read_table(spark, source, "daily_units")
        .dropna(subset=ITEM)
        .filter(has_target())
    )
    units_log = log_units(F.col("units"))
    counts = sales.groupBy(*ITEM, "units").agg(
        units_log.alias("value"), F.count("*").alias("weight")
    )
    fences = compute_iqr_fences(counts, ITEM).drop(*QUARTILES)
    return (
        join_group_summary(sales, fences, ITEM)
        .select(
            *SALE_COLUMNS,
            classify_outlier(units_log).alias("side"),
            *(
                snap_to_zero(F.col(fence)).alias(fence)
                for fence in ("lower_fence", "upper_fence")
            ),
        )
        .dropna(subset="side")
    )


def _add_empty_column_rows(
    summary: DataFrame, column_names: Sequence[str], counts: list[str]
) -> DataFrame:
    """Add a row with zero counts for each column that is missing from the summary."""
    expected_columns = create_literal_table(
        summary.sparkSession, [(name,) for name in column_names], "column_name string"
    )
    return expected_columns.join(summary, "column_name", "left").fillna(0, counts)
