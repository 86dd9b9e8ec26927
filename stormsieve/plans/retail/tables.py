"""The three retail tables and the join that enriches sales with weather data.

The tables have no key constraints and are inner joined: duplicate keys multiply rows, null keys
never match, and sales without a station or a weather report for that date are dropped.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.functions.sales import is_weekend, log_units, season
from stormsieve.functions.weather import MEASURES, is_raining, reading
from stormsieve.operators.joins import find_hot_keys, join_salted, sample_group_sizes
from stormsieve.operators.sizing import safe_to_broadcast
from stormsieve.sources.outputs import run_concurrently
from stormsieve.sources.tables import read_table

TABLE_NAMES = ("daily_units", "store_stations", "station_weather")
SALE_COLUMNS = ["cal_date", "store_nbr", "item_nbr", "units"]
JOINED_SALE_COLUMNS = ["cal_date", "store_nbr", "item_nbr", "station_nbr", "units"]
STORE_DAY = ["store_nbr", "cal_date"]
STATION_DAY = ["station_nbr", "cal_date"]
ITEM = ["item_nbr"]
# Predictor columns for the demand models. The order matters.
PREDICTORS = ["tavg", "is_weekend", "is_raining"]
TARGET = "units_log"
DAY_BUCKETS = 64


@dataclass(frozen=True)
class RetailTables:
    """The sales, store-to-station mapping and weather report tables."""

    sales: DataFrame
    stations: DataFrame
    weather: DataFrame
    # Hot key cache, shared with derived instances to avoid sampling the same sales twice.
    _hot_keys: dict[int, DataFrame | None] = field(default_factory=dict, repr=False)

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> Self:
        """Read the source tables, raising a descriptive error for a missing table or column."""
        return cls(
            *run_concurrently(
                spark, lambda name: read_table(spark, source, name), TABLE_NAMES
            )
        )

    def sales_where(self, condition: Column) -> Self:
        """Return a copy with the sales filtered by `condition`."""
        return replace(self, sales=self.sales.filter(condition))

    def reporting(self, *columns: Column | str) -> Self:
        """Return a copy with the weather table projected to its join keys and `columns`.

        Columns derived here, before the join, are computed once per report instead of per sale.
        """
        return replace(self, weather=self.weather.select(*STATION_DAY, *columns))

    def cleaned(self, measures: Sequence[str] = MEASURES) -> Self:
        """Return a copy with only the given weather measures, parsed as numbers."""
        return self.reporting(*map(reading, measures))

    def joined(self) -> DataFrame:
        """Join sales to their stations and daily weather, shuffling the sales at most once."""
        if safe_to_broadcast(self.stations, ["store_nbr"]):
            station_sales = self.sales.join(F.broadcast(self.stations), "store_nbr")
            return self._join_evenly(station_sales, self.weather, STATION_DAY)
        return self._join_evenly(self.sales, self.store_days(), STORE_DAY)

    def store_days(self) -> DataFrame:
        """Join each dated weather report to every store mapped to its station."""
        if safe_to_broadcast(self.stations, ["station_nbr"]):
            dated_reports = self.weather.filter(F.col("cal_date").isNotNull())
            return F.broadcast(self.stations).join(dated_reports, "station_nbr")
        return join_with_days(self.stations, self.weather, "station_nbr")

    def weighted_reports(self) -> DataFrame:
        """Return the weather reports that match a sale, with their joined row count as `n_sales`.

        Weighting by `n_sales` gives the weather statistics of the full join from far fewer rows.
        """
        per_station_day = (
            self.sales.groupBy(STORE_DAY)
            .agg(F.count("*").alias("n_sales"))
            .join(self.stations, "store_nbr")
            .groupBy(STATION_DAY)
            .agg(F.sum("n_sales").alias("n_sales"))
        )
        # Force a sort-merge join: column pruning can make a large table look safe to broadcast.
        return self.weather.join(per_station_day.hint("merge"), STATION_DAY)

    def demand(self) -> DataFrame:
        """Return joined sales with temperature and derived features, excluding null items."""
        filtered_tables = self.sales_where(F.col("item_nbr").isNotNull())
        return with_features(filtered_tables.cleaned(["tavg", "preciptotal"]).joined())

    def observations(self) -> DataFrame:
        """Return the rows of `demand` that are valid for model fitting."""
        return self.demand().filter(is_observation())

    def _join_evenly(
        self, sales: DataFrame, reports: DataFrame, keys: list[str]
    ) -> DataFrame:
        if safe_to_broadcast(reports, keys):
            return sales.join(F.broadcast(reports), keys)
        if (plan_hash := sales.select(keys).semanticHash()) not in self._hot_keys:
            self._hot_keys[plan_hash] = find_hot_keys(
                sample_group_sizes(sales.select(keys)), keys
            )
        return join_salted(
            sales, reports, keys, self._hot_keys[plan_hash], n_rows=self.sales.count()
        )


def join_with_days(df: DataFrame, daily_df: DataFrame, join_key: str) -> DataFrame:
    """Join `df` on `join_key` to the rows of `daily_df` that have a non-null `cal_date`.

    The join is salted by date bucket to spread skewed keys across tasks. A sort-merge join is
    forced because the planner's size estimate ignores that `df` is replicated for every bucket.
    """
    buckets = F.explode(F.sequence(F.lit(0), F.lit(DAY_BUCKETS - 1)))
    salted = daily_df.withColumn(
        "_bucket", F.pmod(F.unix_date("cal_date"), DAY_BUCKETS)
    )
    replicated = df.withColumn("_bucket", buckets)
    return replicated.join(salted.hint("merge"), [join_key, "_bucket"]).drop("_bucket")


def with_features(df: DataFrame) -> DataFrame:
    """Add the rain flag, weekend flag, season and log units to cleaned, joined sales."""
    date = F.col("cal_date")
    return df.withColumns(
        {
            TARGET: log_units(F.col("units")),
            "is_raining": is_raining(F.col("preciptotal")),
            "is_weekend": is_weekend(date),
            "season": season(date),
        }
    )


def has_target() -> Column:
    """Check that log units are defined: `units` is neither null nor negative (net returns)."""
    return F.col("units") >= 0


def is_observation() -> Column:
    """Check whether a row has both a target and a temperature."""
    return has_target() & F.col("tavg").isNotNull()
