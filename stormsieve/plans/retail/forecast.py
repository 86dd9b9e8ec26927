"""Save per-item demand models, and forecast units from weather alone.

Fitting and forecasting are separate jobs, so new weather data can be scored without refitting.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormsieve.errors import MissingInputError
from stormsieve.functions.numeric import snap_to_zero
from stormsieve.functions.sales import is_weekend
from stormsieve.functions.weather import is_raining, reading
from stormsieve.operators import linear, trees
from stormsieve.operators.joins import GROUP_ROWS, skew_join_stored, join_group_summary
from stormsieve.operators.sizing import repartition_by_keys, repartition_if_small
from stormsieve.operators.trees import TreeRules
from stormsieve.plans.retail.models import aggregate_item_cells
from stormsieve.plans.retail.tables import ITEM, PREDICTORS, STORE_DAY, RetailTables
from stormsieve.session import setting
from stormsieve.sources.outputs import (
    get_current_version,
    publishing,
    write_table,
    write_tables,
)
from stormsieve.sources.scratch import checkpoint_rows, new_scratch_path, workspace

STORE_ITEM = ["store_nbr", *ITEM]
STORE_ITEM_DAY = [*STORE_ITEM, "cal_date"]
MODELS = ("linear", "tree")
# Each period is stored as a bitmask in one long, with one bit per day.
PERIOD_DAYS = 64
CODEC_SETTING = "spark.sql.parquet.compression.codec"


def save_demand_models(
    spark: SparkSession, source: str, models: str, rules: TreeRules = TreeRules()
) -> None:
    """Fit on all sales, and publish `linear_models`, `tree_nodes` and `ceilings` under `models`.

    An item's `ceiling` is its maximum observed log units, which caps its forecasts.
    """
    cells_df = checkpoint_rows(
        aggregate_item_cells(RetailTables.read(spark, source).observations())
    )
    ceiling_aggs = F.max("max_y").alias("ceiling"), F.sum("n_rows").alias("n_rows")
    table_builders = {
        "linear_models": lambda: linear.fit_cells(cells_df, ITEM, PREDICTORS),
        "tree_nodes": lambda: trees.fit_trees(cells_df, ITEM, PREDICTORS, rules),
        "ceilings": lambda: cells_df.groupBy(ITEM).agg(*ceiling_aggs),
    }
    with publishing(spark, models) as folder:
        write_tables(spark, folder, table_builders)


def forecast_demand(
    spark: SparkSession, models: str, source: str, output: str | None = None
) -> DataFrame:
    """Write and return `forecasts`: `linear_units` and `tree_units` per store, item and day.

    Forecasts cover every store-item pair in the sales history, on each day that has a temperature
    but no sales row yet. If a day has multiple weather reports, their forecasts are averaged.

    Forecast rows can far outnumber sales rows, so each store-item pair is joined to its models
    before being expanded by day, and the forecasts are written without repartitioning.
    """
    if not (model_folder := get_current_version(spark, models)):
        raise MissingInputError(
            f"There are no demand models in {models}. Run 'fit-demand' first."
        )
    table_names = ("linear_models", "tree_nodes", "ceilings")
    linear_models_df, nodes_df, ceilings_df = (
        spark.read.parquet(f"{model_folder}/{name}") for name in table_names
    )
    tables = RetailTables.read(spark, source)
    with workspace(spark, "forecast") as materialize:
        store_items_df = materialize(_get_store_items(tables.sales))
        weather_df = materialize(_get_store_weather(tables))

        def join_daily_weather(pairs_df: DataFrame) -> DataFrame:
            return skew_join_stored(
                repartition_if_small(materialize(pairs_df)), weather_df, ["store_nbr"]
            )

        def add_tree_predictions(pairs_df: DataFrame) -> DataFrame:
            return trees.predict(
                pairs_df, nodes_df, ITEM, PREDICTORS, "tree", expand=join_daily_weather
            )

        with_ceilings_df = join_group_summary(
            store_items_df, ceilings_df.withColumnRenamed("n_rows", GROUP_ROWS), ITEM
        )
        scored_df = linear.predict(
            with_ceilings_df,
            linear_models_df,
            ITEM,
            PREDICTORS,
            "linear",
            expand=add_tree_predictions,
        )
        forecasts_df = _average_daily_forecasts(scored_df.filter(~_has_sales_row()))
        with publishing(spark, output) as output_folder, setting(
            spark, CODEC_SETTING, "zstd"
        ):
            return write_table(forecasts_df, output_folder, "forecasts")


def retail_demand_forecast(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit and save the demand models, forecast with the reloaded models, and sum by month."""
    models = new_scratch_path(spark, "demand-models")
    save_demand_models(spark, source, models)
    totals = (
        snap_to_zero(F.sum(f"{model}_units")).alias(f"{model}_units")
        for model in MODELS
    )
    return (
        forecast_demand(spark, models, source, output)
        .groupBy(*STORE_ITEM, F.trunc("cal_date", "month").alias("month_start"))
        .agg(F.count("*").alias("n_days"), *totals)
    )


def _get_store_items(sales: DataFrame) -> DataFrame:
    """Return store-item pairs with `listed`, a map of period to bitmask of days with sales rows."""
    period, day_offset = _period_and_day()
    bitmasks_df = (
        sales.dropna(subset=STORE_ITEM)
        .groupBy(*STORE_ITEM, period.alias("period"))
        .agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1).cast("long"), day_offset)
            ).alias("days")
        )
    )
    map_entry = F.when(F.col("period").isNotNull(), F.struct("period", "days"))
    bitmask_by_period = F.map_from_entries(F.collect_list(map_entry))
    return bitmasks_df.groupBy(STORE_ITEM).agg(bitmask_by_period.alias("listed"))


def _get_store_weather(tables: RetailTables) -> DataFrame:
    """Return predictors for each report with a temperature, plus `n_reports` per store and day."""
    reports_df = tables.reporting(
        reading("tavg"),
        is_weekend(F.col("cal_date")).alias("is_weekend"),
        is_raining(reading("preciptotal")).alias("is_raining"),
    ).store_days()
    valid_df = reports_df.dropna(subset="tavg").drop("station_nbr")
    n_reports = F.count("*").over(Window.partitionBy(STORE_DAY))
    return repartition_by_keys(valid_df, STORE_DAY, reports_df.count()).withColumn(
        "n_reports", n_reports
    )


def _average_daily_forecasts(scored_df: DataFrame) -> DataFrame:
    """Return one forecast per store, item and day, aggregating only days with multiple reports."""
    single_report_df, multi_report_df = (
        scored_df.filter(f"n_reports {op} 1") for op in "=>"
    )
    units = (_log_to_units(model).alias(f"{model}_units") for model in MODELS)
    means = (F.avg(_log_to_units(model)).alias(f"{model}_units") for model in MODELS)
    averaged_df = multi_report_df.groupBy(STORE_ITEM_DAY).agg(*means)
    return single_report_df.select(*STORE_ITEM_DAY, *units).unionByName(averaged_df)


def _has_sales_row() -> Column:
    period, day_offset = _period_and_day()
    return F.getbit(F.try_element_at("listed", period), day_offset).eqNullSafe(1)


def _period_and_day() -> tuple[Column, Column]:
    epoch_day = F.unix_date("cal_date")
    return F.floor(epoch_day / PERIOD_DAYS), F.pmod(epoch_day, F.lit(PERIOD_DAYS))


def _log_to_units(prediction_col: str) -> Column:
    return F.expm1(F.greatest(F.least(prediction_col, "ceiling"), F.lit(0.0)))
