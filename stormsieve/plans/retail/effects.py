"""Effects of season, rain, cold and weekends on each item's log sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.functions.numeric import snap_to_zero
from stormsieve.functions.weather import COLD_THRESHOLD, day_type, temperature_band
from stormsieve.operators.cuts import best_regression_cuts
from stormsieve.operators.ordered import with_rank
from stormsieve.operators.trees import TreeRules
from stormsieve.plans.retail.tables import ITEM, TARGET, RetailTables, has_target

# Minimum rows both with and without a condition, and the decimal precision used to rank lifts.
MIN_ROWS_FOR_LIFT = 20
LIFT_DECIMALS = 9


def mean_sales(demand_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute `n_rows` and mean log units per item and group, including zero-sales days."""
    grouped = demand_df.filter(has_target()).groupBy(*ITEM, *group_cols)
    return grouped.agg(F.count("*").alias("n_rows"), F.avg(TARGET).alias("mean_sales"))


def compute_season_means(demand_df: DataFrame) -> DataFrame:
    """Compute mean log sales per item and season."""
    return mean_sales(demand_df, "season")


def compute_rain_means(demand_df: DataFrame) -> DataFrame:
    """Compute mean log sales per item on rainy and clear days."""
    label = day_type(F.col("is_raining")).alias("day_type")
    means_df = mean_sales(demand_df, "is_raining")
    return means_df.select(*ITEM, "is_raining", label, "n_rows", "mean_sales")


def compute_temperature_means(
    demand_df: DataFrame, cold_below: float = COLD_THRESHOLD
) -> DataFrame:
    """Compute mean log sales per item and temperature, labeling each temperature cold or warm."""
    band = temperature_band(F.col("tavg"), cold_below).alias("band")
    means_df = mean_sales(demand_df.filter(F.col("tavg").isNotNull()), "tavg")
    return means_df.select(*ITEM, "tavg", band, "n_rows", "mean_sales")


def mean_by_season(spark: SparkSession, source: str) -> DataFrame:
    """Compare every item's mean log sales across the four seasons."""
    return compute_season_means(RetailTables.read(spark, source).demand())


def mean_by_rain(spark: SparkSession, source: str) -> DataFrame:
    """Compare every item's mean log sales on rainy and clear days."""
    return compute_rain_means(RetailTables.read(spark, source).demand())


def temperature_bands(
    spark: SparkSession, source: str, cold_below: float = COLD_THRESHOLD
) -> DataFrame:
    """Return every item's mean log sales by temperature."""
    return compute_temperature_means(
        RetailTables.read(spark, source).demand(), cold_below
    )


def weather_lift_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank items by their lift in mean log sales on cold days, rainy days and weekends."""
    conditions = {
        "cold": F.col("tavg") < COLD_THRESHOLD,
        "rain": F.col("is_raining") == 1,
        "weekend": F.col("is_weekend") == 1,
    }
    y = F.col(TARGET)
    contrasts = (
        F.struct(
            F.lit(name).alias("driver"),
            F.col("item_nbr"),
            F.count_if(condition).alias("n_with"),
            F.count_if(~condition).alias("n_without"),
            snap_to_zero(
                F.avg(F.when(condition, y)) - F.avg(F.when(~condition, y))
            ).alias("lift"),
        )
        for name, condition in conditions.items()
    )
    lifts_df = (
        RetailTables.read(spark, source)
        .observations()
        .groupBy(ITEM)
        .agg(F.array(*contrasts).alias("contrasts"))
        .select(F.inline("contrasts"))
        .filter(F.least("n_with", "n_without") >= MIN_ROWS_FOR_LIFT)
    )
    order_by = [F.round("lift", LIFT_DECIMALS).desc(), "item_nbr"]
    return with_rank(lifts_df, ["driver"], order_by, "lift_rank")


def best_temperature_split(
    spark: SparkSession, source: str, rules: TreeRules = TreeRules()
) -> DataFrame:
    """Find the temperature threshold with the highest regression split gain for each item."""
    sales_df = RetailTables.read(spark, source).observations()
    cells_df = sales_df.select(
        *ITEM, "tavg", F.lit(1).alias("n_rows"), F.col(TARGET).alias("mean_y")
    )
    return (
        best_regression_cuts(cells_df, ITEM, ["tavg"], rules.min_leaf)
        .filter(F.col("n_below") + F.col("n_above") >= rules.min_split)
        .select(
            *ITEM,
            "cut",
            "gain",
            F.col("n_below").alias("n_cold"),
            (F.col("y_below") / F.col("n_below")).alias("mean_cold"),
            F.col("n_above").alias("n_warm"),
            (F.col("y_above") / F.col("n_above")).alias("mean_warm"),
        )
    )
