"""Streaming jobs that incrementally update retail metrics from sales.

Sales are joined to weather inside each micro-batch. A join in the streaming plan would shuffle the
whole weather table for every batch, and could not split a hot key. Instead, each batch reads only
the weather reports for its own dates and merges its aggregates with those of earlier batches.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormsieve.functions.weather import is_raining, reading
from stormsieve.operators import linear
from stormsieve.operators.ordered import top_k_per_group
from stormsieve.operators.sizing import collect_distinct_days
from stormsieve.plans.retail.features import item_days
from stormsieve.plans.retail.models import select_coefficients
from stormsieve.plans.retail.sellers import TOP_K, best_seller_order, sum_units_by_item
from stormsieve.plans.retail.tables import (
    ITEM,
    PREDICTORS,
    SALE_COLUMNS,
    STATION_DAY,
    TARGET,
    RetailTables,
)
from stormsieve.sources.batches import AppendTable, DatedTable, UpsertTable
from stormsieve.sources.scratch import workspace
from stormsieve.streaming.runner import start

VARIABLES = [*PREDICTORS, TARGET]

ITEM_DAYS = UpsertTable(
    "item_days",
    "item_nbr long, cal_date date, n_rows long, tavg double, total_units long, n_temperatures long",
    key=("item_nbr", "cal_date"),
)
ITEM_MOMENTS = UpsertTable(
    "item_moments",
    "item_nbr long, n_rows long, "
    + ", ".join(f"{name} double" for name in linear.moment_columns(len(VARIABLES))),
    key=("item_nbr",),
)
ITEM_MODELS = UpsertTable(
    "item_models",
    "item_nbr long, n_rows long, intercept double, b_tavg double, b_weekend double, "
    "b_raining double",
    key=("item_nbr",),
)
MONTH_TOTALS = UpsertTable(
    "month_totals",
    "month_start date, item_nbr long, total_units long",
    key=("month_start", "item_nbr"),
)
MONTH_RANKING = UpsertTable(
    "month_ranking",
    "month_start date, item_rank int, item_nbr long, total_units long",
    key=("month_start", "item_rank"),
)
MATCHES = AppendTable(
    "matches",
    "cal_date date, store_nbr long, item_nbr long, station_nbr long, units long, tavg double, "
    "is_raining int",
)
SALES = DatedTable("sales", "cal_date date, store_nbr long, item_nbr long, units long")
REPORTS = DatedTable(
    "reports", "station_nbr long, cal_date date, tavg double, is_raining int"
)


def maintain_item_days(
    tables: RetailTables, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert daily units and temperature per item from streaming sales into `ITEM_DAYS`."""

    def process_batch(sales: DataFrame, batch_id: int) -> None:
        date_filter = _build_date_filter(sales, "cal_date")
        updates = item_days(
            RetailTables(sales, tables.stations, tables.weather.filter(date_filter))
        )
        existing = ITEM_DAYS.read(
            sales.sparkSession, output_dir, before=batch_id
        ).filter(date_filter)
        ITEM_DAYS.write(
            _merge_item_days(updates, existing).sortWithinPartitions("cal_date"),
            output_dir,
            batch_id,
        )

    return start(tables.sales, process_batch, output_dir, interval)


def maintain_item_models(
    tables: RetailTables, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update each item's linear demand model in `ITEM_MODELS` from streaming sales.

    Models are fitted from the means and cross-products in `ITEM_MOMENTS`, so historical sales are
    never reread.
    """

    def process_batch(sales: DataFrame, batch_id: int) -> None:
        weather = tables.weather.filter(_build_date_filter(sales, "cal_date"))
        observations = RetailTables(sales, tables.stations, weather).observations()
        updates = linear.row_moments(observations, ITEM, VARIABLES)
        existing = ITEM_MOMENTS.read(sales.sparkSession, output_dir, before=batch_id)
        merged = linear.add_moments(updates, existing, ITEM, len(VARIABLES))
        models = linear.solve(
            ITEM_MOMENTS.write(merged, output_dir, batch_id), ITEM, PREDICTORS
        )
        ITEM_MODELS.write(select_coefficients(models, ITEM), output_dir, batch_id)

    return start(tables.sales, process_batch, output_dir, interval)


def maintain_month_ranking(
    sales: DataFrame, output_dir: str, interval: str | None = None, k: int = TOP_K
) -> StreamingQuery:
    """Maintain each month's top `k` items by units sold in `MONTH_RANKING`.

    Product returns can lower a total, so totals are stored for all items. Only months with updated
    totals are re-ranked.
    """

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        written = MONTH_TOTALS.write(
            updates.sortWithinPartitions("month_start"), output_dir, batch_id
        )
        totals = MONTH_TOTALS.read(updates.sparkSession, output_dir)
        totals = totals.filter(_build_date_filter(written, "month_start"))
        ranking = top_k_per_group(
            totals, ["month_start"], best_seller_order(), k, "item_rank"
        )
        MONTH_RANKING.write(ranking, output_dir, batch_id)

    month = F.trunc("cal_date", "month").alias("month_start")
    totals = sum_units_by_item(sales.dropna(subset=["cal_date", "units"]), month)
    return start(totals, process_batch, output_dir, interval, "update")


def match_sales_with_weather(
    tables: RetailTables,
    output_dir: str,
    interval: str | None = None,
    period_days: int = 1,
) -> StreamingQuery:
    """Join each sale to its weather report once both have arrived, and append to `MATCHES`.

    Either side can arrive arbitrarily late, so a stream-stream join would keep every sale in state
    indefinitely. Instead, each side is written to a date-partitioned table. Each batch joins new
    sales to all reports so far, and new reports to earlier sales, reading only the relevant
    partitions. Small retailers can raise `period_days` to store several days per partition, but
    must not change it once data has been written.
    """
    staging_tables = [
        replace(table, period_days=period_days) for table in (SALES, REPORTS)
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with workspace(spark, "arrivals") as materialize:
            new_events = materialize(batch_df)
            sales = new_events.filter("is_sale").select(SALE_COLUMNS)
            reports = new_events.filter("NOT is_sale").select(
                *STATION_DAY, "tavg", "is_raining"
            )
            prior_sales, prior_reports = (
                table.read(
                    spark,
                    output_dir,
                    collect_distinct_days(other_side, "cal_date"),
                    before=batch_id,
                )
                for table, other_side in zip(staging_tables, (reports, sales))
            )
            new_sale_matches = RetailTables(
                sales, tables.stations, prior_reports.union(reports)
            ).joined()
            late_report_matches = RetailTables(
                prior_sales, tables.stations, reports
            ).joined()
            MATCHES.write(
                new_sale_matches.unionByName(late_report_matches), output_dir, batch_id
            )
            for table, df in zip(staging_tables, (sales, reports)):
                table.write(df, output_dir, batch_id)

    sales = tables.sales.withColumn("is_sale", F.lit(True))
    reports = tables.weather.select(
        *STATION_DAY,
        reading("tavg"),
        is_raining(reading("preciptotal")).alias("is_raining"),
        F.lit(False).alias("is_sale"),
    )
    events = sales.unionByName(reports, allowMissingColumns=True).dropna(
        subset="cal_date"
    )
    return start(events, process_batch, output_dir, interval)


def _merge_item_days(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge new and existing daily item aggregates, returning only the keys in `updates`."""
    weight = F.col("n_temperatures")
    return (
        updates.withColumn("changed", F.lit(True))
        .unionByName(existing, allowMissingColumns=True)
        .groupBy(*ITEM_DAYS.key)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "total_units", "n_temperatures")
            ),
            F.try_divide(F.sum(F.col("tavg") * weight), F.sum(weight)).alias("tavg"),
            F.bool_or("changed").alias("changed"),
        )
        .filter("changed")
    )


def _build_date_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate for the dates in `df` that can be pushed down to skip Parquet pages."""
    dates = ", ".join(
        f"date_from_unix_date({day})" for day in collect_distinct_days(df, column)
    )
    return F.expr(f"{column} IN ({dates})") if dates else F.lit(False)
