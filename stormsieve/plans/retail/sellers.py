"""Best-seller rankings. Totals are computed before joins and include returns and duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.operators.ordered import top_k_per_group
from stormsieve.operators.sketches import find_heavy_hitters
from stormsieve.plans.retail.tables import SALE_COLUMNS, RetailTables
from stormsieve.sources.tables import read_table

# Default number of best sellers, and the minimum share of total units for a heavy hitter.
TOP_K = 3
HEAVY_HITTER_SHARE = 0.001


def sum_units_by_item(sales: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Compute `total_units` per item and `extra_keys`. The total is null if all units are null."""
    item_sales = sales.filter(F.col("item_nbr").isNotNull())
    return item_sales.groupBy(*extra_keys, "item_nbr").agg(
        F.sum("units").alias("total_units")
    )


def best_seller_order() -> list[Column]:
    """Return the sort order: total units descending with nulls last, then item number ascending."""
    return [F.desc_nulls_last("total_units"), F.asc("item_nbr")]


def find_best_sellers(sales: DataFrame, k: int = TOP_K) -> list[int]:
    """Collect the `k` best-selling item numbers into a list, to allow predicate pushdown."""
    return [
        row.item_nbr
        for row in sum_units_by_item(sales).orderBy(best_seller_order()).take(k)
    ]


def filter_to_best_sellers(
    tables: RetailTables, items: Sequence[int] | None = None
) -> RetailTables:
    """Return the tables with sales filtered to `items`, which defaults to the best sellers."""
    selected_items = find_best_sellers(tables.sales) if items is None else list(items)
    return tables.sales_where(F.col("item_nbr").isin(selected_items))


def units_by_item(spark: SparkSession, source: str) -> DataFrame:
    """Return each item's row count, zero-unit row count and total units."""
    return (
        read_table(spark, source, "daily_units")
        .groupBy("item_nbr")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("units") == 0).alias("n_zero"),
            F.sum("units").alias("total_units"),
        )
    )


def top_k_items(spark: SparkSession, source: str, k: int = TOP_K) -> DataFrame:
    """Return the `k` best-selling items across all stores, with their ranks."""
    totals = sum_units_by_item(read_table(spark, source, "daily_units"))
    ranked = top_k_per_group(
        totals.orderBy(best_seller_order()).limit(k),
        [],
        best_seller_order(),
        k,
        "item_rank",
    )
    return ranked.select("item_rank", "item_nbr", "total_units")


def top_items_by_store(spark: SparkSession, source: str, k: int = TOP_K) -> DataFrame:
    """Return each store's `k` best sellers, flagging those also in the chain-wide top `k`."""
    sales = read_table(spark, source, "daily_units").dropna(subset="units")
    totals = sum_units_by_item(sales.dropna(subset="store_nbr"), "store_nbr")
    return top_k_per_group(
        totals, ["store_nbr"], best_seller_order(), k, "item_rank"
    ).select(
        "store_nbr",
        "item_rank",
        "item_nbr",
        "total_units",
        F.col("item_nbr").isin(find_best_sellers(sales, k)).alias("chain_top"),
    )


def approx_best_sellers(
    spark: SparkSession, source: str, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find items with at least `share` of all units sold, without a full per-item aggregation."""
    heavy_hitters = find_heavy_hitters(
        read_table(spark, source, "daily_units"), "item_nbr", "units", share
    )
    return heavy_hitters.toDF("item_nbr", "est_units", "all_units")


def retail_top_item_extract(
    spark: SparkSession, source: str, items: Sequence[int] | None = None
) -> DataFrame:
    """Join sales of `items` (default: the best sellers) to their station's raw weather report."""
    tables = filter_to_best_sellers(RetailTables.read(spark, source), items)
    weather_columns = [
        column for column in tables.weather.columns if column not in SALE_COLUMNS
    ]
    return tables.joined().select(*SALE_COLUMNS, *weather_columns)
