"""Cleaned, joined and split versions of the retail tables, for all items."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormsieve.functions.numeric import snap_to_zero, sum_where
from stormsieve.functions.sales import weekday_number
from stormsieve.functions.weather import MEASURES, is_reported, reading
from stormsieve.operators.ordered import with_rank
from stormsieve.operators.quantiles import count_column_values, compute_quantiles
from stormsieve.operators.sizing import collect_distinct_days
from stormsieve.operators.splits import (
    DEFAULT_SPLIT_SEED,
    TRAIN,
    in_split,
    split_exact,
    split_chronologically,
)
from stormsieve.plans.retail.tables import (
    JOINED_SALE_COLUMNS,
    STATION_DAY,
    RetailTables,
    with_features,
)
from stormsieve.sources.scratch import checkpoint_rows
from stormsieve.sources.tables import read_table

# Default item for the daily time series report.
FEATURED_ITEM = 5


def clean_weather(spark: SparkSession, source: str) -> DataFrame:
    """Parse station readings: trace amounts become 0.005 inches and invalid values become null."""
    weather_df = read_table(spark, source, "station_weather")
    return weather_df.select(*STATION_DAY, "codesum", *map(reading, MEASURES))


def demand_features(spark: SparkSession, source: str) -> DataFrame:
    """Join sales to weather and add rain, calendar and log-sales features."""
    measures = ["tavg", "preciptotal", "snowfall"]
    return with_features(
        RetailTables.read(spark, source).cleaned(measures).joined()
    ).select(
        *JOINED_SALE_COLUMNS,
        *measures,
        "is_raining",
        weekday_number(F.col("cal_date")).alias("weekday_number"),
        "is_weekend",
        F.month("cal_date").alias("month_number"),
        "season",
        "units_log",
    )


def item_days(tables: RetailTables) -> DataFrame:
    """Aggregate joined sales per item and day: row count, mean temperature and total units.

    Sales whose station reported no temperature are dropped. Unparseable temperatures are excluded
    from the mean and from `n_temperatures`, but their sales are still counted.
    """
    reported = is_reported(F.col("tavg")).alias("reported")
    return (
        tables.reporting(reading("tavg"), reported)
        .joined()
        .filter(F.col("item_nbr").isNotNull() & F.col("reported"))
        .groupBy("item_nbr", "cal_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("tavg").alias("tavg"),
            F.sum("units").alias("total_units"),
            F.count("tavg").alias("n_temperatures"),
        )
    )


def daily_sales_temperature(
    spark: SparkSession, source: str, item: int = FEATURED_ITEM
) -> DataFrame:
    """Return one item's daily units and the mean temperature at its stores, ordered by date."""
    daily_df = item_days(
        RetailTables.read(spark, source).sales_where(F.col("item_nbr") == item)
    )
    # Only one row per calendar day remains, so an unpartitioned window is safe.
    day_no = F.row_number().over(Window.orderBy("cal_date")).alias("day_no")
    return daily_df.select("cal_date", day_no, "tavg", "total_units").orderBy(
        "cal_date"
    )


def factor_levels(spark: SparkSession, source: str) -> DataFrame:
    """Return sorted levels and 1-based codes for the categorical columns of the joined sales."""

    def build_level_struct(factor: str, sort_key: Column) -> Column:
        return F.struct(
            F.lit(factor).alias("factor_name"),
            F.col(factor).cast("string").alias("level_name"),
            sort_key.cast("long").alias("number"),
        )

    factors = {
        "item_nbr": F.col("item_nbr"),
        "is_raining": F.col("is_raining"),
        "season": F.lit(0),
    }
    levels_df = (
        with_features(
            RetailTables.read(spark, source).cleaned(["preciptotal"]).joined()
        )
        .groupBy(*factors)
        .count()
        .select(
            "count",
            F.inline(
                F.array(*(build_level_struct(*factor) for factor in factors.items()))
            ),
        )
        .dropna(subset="level_name")
        .groupBy("factor_name", "level_name", "number")
        .agg(F.sum("count").alias("n_rows"))
    )
    encoded_df = with_rank(
        levels_df, ["factor_name"], ["number", "level_name"], "level_code"
    )
    return encoded_df.select("factor_name", "level_name", "level_code", "n_rows")


def split_sales(
    spark: SparkSession, source: str, seed: int = DEFAULT_SPLIT_SEED
) -> DataFrame:
    """Randomly split all sales into train, validate and test sets of exactly 60/20/20."""
    return split_exact(read_table(spark, source, "daily_units"), seed)


def forward_median_imputation(spark: SparkSession, source: str) -> DataFrame:
    """Return the null count and median-imputed mean per measure and chronological split.

    Medians come from the train split, which holds the earliest days. Counts and medians are
    computed over joined sales, so each report is weighted by the number of sales it joins to.
    """
    reports_df = checkpoint_rows(
        RetailTables.read(spark, source).cleaned().weighted_reports()
    )
    reports_df = split_chronologically(
        reports_df, "cal_date", collect_distinct_days(reports_df, "cal_date")
    )
    counts_df = checkpoint_rows(
        count_column_values(reports_df, MEASURES, ["split_name"], "n_sales")
    )
    medians_df = compute_quantiles(
        counts_df.filter(in_split(TRAIN)), ["column_name"], {"train_median": 0.5}
    )

    value = F.col("value")
    weight = F.col("weight")
    median = F.col("train_median")
    split_stats_df = counts_df.groupBy("column_name", "split_name").agg(
        F.sum(weight).alias("n_rows"),
        sum_where(value.isNull(), weight).alias("n_missing"),
        sum_where(value.isNotNull(), value * weight).alias("measured_sum"),
    )
    imputed_mean = F.coalesce(
        (F.col("measured_sum") + F.col("n_missing") * median) / F.col("n_rows"),
        F.try_divide("measured_sum", F.col("n_rows") - F.col("n_missing")),
    )
    return split_stats_df.join(
        medians_df.select("column_name", median), "column_name", "left"
    ).select(
        F.col("column_name").alias("measure"),
        "split_name",
        "n_rows",
        "n_missing",
        snap_to_zero(median).alias("train_median"),
        snap_to_zero(imputed_mean).alias("mean_filled"),
    )
