"""Data quality checks for the raw retail tables. Review these before using downstream results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.errors import SchemaError
from stormsieve.functions.numeric import sum_where
from stormsieve.functions.text import to_number, trim
from stormsieve.functions.weather import (
    MEASURES,
    NOT_MEASURED,
    TRACE,
    TRACE_MEASURES,
    is_coded_wet,
    is_raining,
    reading,
)
from stormsieve.operators.sizing import repartition_if_small
from stormsieve.plans.retail.tables import (
    STATION_DAY,
    STORE_DAY,
    TABLE_NAMES,
    RetailTables,
)
from stormsieve.sources.outputs import publishing, write_tables
from stormsieve.sources.tables import read_table

PREVIEW_ROWS = 5
EXPECTED_KEYS = {
    "daily_units": ["cal_date", "store_nbr", "item_nbr"],
    "store_stations": ["store_nbr"],
    "station_weather": STATION_DAY,
}


def register_views(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read the retail tables, validate their schemas and register them as temporary views."""
    tables = {name: read_table(spark, source, name) for name in TABLE_NAMES}
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return tables


def audit_columns(rows: DataFrame) -> DataFrame:
    """Return each column's `column_name`, `data_type`, `n_rows` and `n_null` in a single pass."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(name)).alias("n_null"),
        )
        for name, dtype in rows.dtypes
    )
    return rows.agg(F.array(*column_stats).alias("lines")).select(F.inline("lines"))


def retail_source_catalog(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List every retail source column with its null count and its table's row count.

    Also registers the tables as SQL views and writes short previews of sales and weather.
    """
    tables = register_views(spark, source)
    previews = {
        "sales_preview": lambda: tables["daily_units"].limit(PREVIEW_ROWS),
        "weather_preview": lambda: tables["station_weather"].limit(PREVIEW_ROWS),
    }
    with publishing(spark, output) as output_dir:
        write_tables(spark, output_dir, previews)
    audits = (
        audit_columns(table).select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, audits)


def retail_repeated_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate keys, which double-count sales or cause join fan-out.

    `n_versions` counts a key's distinct rows: 1 means exact duplicates, more means a conflict.
    """

    def find_duplicate_keys(table_name: str) -> DataFrame:
        table = read_table(spark, source, table_name).dropna(
            subset=EXPECTED_KEYS[table_name]
        )
        return (
            table.groupBy(table.columns)
            .count()
            .groupBy(EXPECTED_KEYS[table_name])
            .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
            .filter(F.col("n_rows") > 1)
            .withColumn("table_name", F.lit(table_name))
        )

    duplicate_keys = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(find_duplicate_keys, TABLE_NAMES),
    )
    return duplicate_keys.select(
        "table_name",
        "cal_date",
        "store_nbr",
        "item_nbr",
        "station_nbr",
        "n_rows",
        "n_versions",
    )


def join_coverage_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the sales per store that the station and weather joins drop or duplicate.

    Sales with the same store and day match the same reports, so they are aggregated before joining.
    """
    tables = RetailTables.read(spark, source)
    daily_sales = tables.sales.groupBy(STORE_DAY).agg(
        F.count("*").alias("n"), F.sum("units").alias("units")
    )
    report_counts = (
        tables.store_days().groupBy(STORE_DAY).agg(F.count("*").alias("n_reports"))
    )
    is_matched = F.col("n_reports").isNotNull()
    store_coverage = (
        daily_sales.join(report_counts, STORE_DAY, "left")
        .groupBy("store_nbr")
        .agg(
            F.sum("n").alias("n_rows"),
            sum_where(is_matched, F.col("n")).alias("n_matched"),
            sum_where(is_matched, F.col("n") * F.col("n_reports")).alias("n_joined"),
            sum_where(~is_matched, F.col("units")).alias("units_lost"),
        )
    )
    station_counts = tables.stations.groupBy("store_nbr").agg(
        F.count("station_nbr").alias("n_stations")
    )
    n_no_station = F.when(F.col("n_stations") > 0, 0).otherwise(F.col("n_rows"))
    return store_coverage.join(station_counts, "store_nbr", "left").select(
        "store_nbr",
        "n_rows",
        n_no_station.alias("n_no_station"),
        (F.col("n_rows") - n_no_station - F.col("n_matched")).alias("n_no_weather"),
        "n_matched",
        "n_joined",
        "units_lost",
    )


def weather_missing_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count valid readings and missing readings by cause, per station and measure."""
    weather = read_table(spark, source, "station_weather")
    cleaned = weather.select(*map(reading, MEASURES))
    if not_numeric := [name for name, dtype in cleaned.dtypes if dtype != "double"]:
        raise SchemaError(
            f"These measures are not numeric after cleaning: {not_numeric}."
        )

    trimmed = trim(F.col("raw"))
    n_missing = F.col("n_rows") - F.col("n_numeric") - F.col("n_trace")
    return (
        repartition_if_small(weather)
        .unpivot("station_nbr", list(MEASURES), "measure", "raw")
        .groupBy("station_nbr", "measure")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(to_number(F.col("raw"))).alias("n_numeric"),
            F.count_if(
                F.col("measure").isin(*TRACE_MEASURES) & (trimmed == TRACE)
            ).alias("n_trace"),
            F.count_if(trimmed == NOT_MEASURED).alias("n_marked"),
        )
        .withColumns({"n_other": n_missing - F.col("n_marked"), "n_missing": n_missing})
    )


def rain_code_contradictions(spark: SparkSession, source: str) -> DataFrame:
    """Count per station how often weather codes and measured precipitation disagree on rain."""
    reports = read_table(spark, source, "station_weather").select(
        "station_nbr",
        (is_raining(reading("preciptotal")) == 1).alias("measured"),
        is_coded_wet(F.col("codesum")).alias("coded"),
    )
    rain_measured = F.col("measured")
    rain_coded = F.col("coded")
    return reports.groupBy("station_nbr").agg(
        F.count("*").alias("n_rows"),
        F.count_if(rain_measured & rain_coded).alias("n_both"),
        F.count_if(rain_measured & ~rain_coded).alias("n_measured_only"),
        F.count_if(rain_coded & ~rain_measured).alias("n_coded_only"),
        (F.count_if(rain_measured != rain_coded) / F.count("*")).alias(
            "contradiction_rate"
        ),
    )
