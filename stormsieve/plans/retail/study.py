"""End-to-end demand study of the best sellers, from source tables to an output directory.

Rows are split randomly rather than by date, so validation scores measure explanatory power, not
forecast accuracy. `stormsieve.plans.retail.models` evaluates the same models as forecasts.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.functions.weather import MEASURES, day_type
from stormsieve.operators import linear, trees
from stormsieve.operators.imputation import fill_missing, medians
from stormsieve.operators.joins import skew_join_stored
from stormsieve.operators.quantiles import count_column_values
from stormsieve.operators.sizing import scaled_shuffle_partitions
from stormsieve.operators.splits import (
    DEFAULT_SPLIT_SEED,
    TRAIN,
    VALIDATE,
    content_hash,
    in_split,
    split_exact,
)
from stormsieve.plans.retail.effects import (
    compute_rain_means,
    compute_season_means,
    compute_temperature_means,
)
from stormsieve.plans.retail.models import (
    compute_holdout_scores,
    aggregate_item_cells,
    summarize_nodes,
)
from stormsieve.plans.retail.profiles import (
    PROFILED_COLUMNS,
    profile_value_counts,
    compute_units_box_plots,
)
from stormsieve.plans.retail.quality import audit_columns
from stormsieve.plans.retail.sellers import filter_to_best_sellers
from stormsieve.plans.retail.tables import (
    ITEM,
    JOINED_SALE_COLUMNS,
    PREDICTORS,
    STATION_DAY,
    TARGET,
    RetailTables,
    has_target,
    is_observation,
    with_features,
)
from stormsieve.sources.outputs import (
    publishing,
    run_concurrently,
    write_table,
    write_tables,
)
from stormsieve.sources.scratch import checkpoint_rows, stored
from stormsieve.sources.tables import create_literal_table

MODEL_COLUMNS = [
    *JOINED_SALE_COLUMNS,
    TARGET,
    "is_raining",
    "is_weekend",
    "season",
    "split_name",
]
WEATHER_REPORT_KEY = [*STATION_DAY, "report_hash"]
# Item shown in the dedicated cold-weather demand chart.
COLD_WEATHER_ITEM = 45

TableBuilders = dict[str, Callable[[], DataFrame]]


class SplitSales:
    """Joined sales with a 60/20/20 train/validation/test split.

    During the split, each sale holds only a hash of its weather report. The measures are joined
    back afterwards, and only where they are needed.
    """

    def __init__(self, tables: RetailTables, seed: int = DEFAULT_SPLIT_SEED) -> None:
        hashed_tables = tables.cleaned().reporting(
            content_hash(MEASURES).alias("report_hash"), *MEASURES
        )
        self._n_rows = tables.sales.count() + tables.weather.count()
        with scaled_shuffle_partitions(tables.sales.sparkSession, self._n_rows):
            self._reports = stored(
                hashed_tables.weather.groupBy(*WEATHER_REPORT_KEY, *MEASURES).count()
            )
            exploded_reports = self._reports.select(
                *WEATHER_REPORT_KEY, F.explode(F.sequence(F.lit(1), "count"))
            )
            joined = replace(
                tables, weather=exploded_reports.select(WEATHER_REPORT_KEY)
            ).joined()
            self._sales = split_exact(
                joined.select(*JOINED_SALE_COLUMNS, "report_hash"), seed
            )

    def training_medians(self) -> dict[str, float | None]:
        """Compute each measure's median on training rows only, to avoid leakage in imputation."""
        train_counts = (
            self._sales.filter(in_split(TRAIN))
            .groupBy(WEATHER_REPORT_KEY)
            .agg(F.count("*").alias("n_train"))
        )
        # Force a sort-merge join: reports compress so well that the planner would underestimate
        # their size and broadcast them.
        weighted_reports = self._reports.join(
            train_counts.hint("merge"), WEATHER_REPORT_KEY
        )
        with scaled_shuffle_partitions(weighted_reports.sparkSession, self._n_rows):
            return medians(weighted_reports, MEASURES, weight="n_train")

    def rows(self) -> DataFrame:
        """Return the sales with their features and cleaned measures, before imputation.

        The rain flag is derived here so that imputed precipitation never marks a day as rainy.
        """
        rows = skew_join_stored(self._sales, self._reports, WEATHER_REPORT_KEY)
        return with_features(rows).select(*MODEL_COLUMNS, *MEASURES)


def build_median_table(
    spark: SparkSession, learned: dict[str, float | None]
) -> DataFrame:
    """Convert the training medians to a DataFrame with one row per measure."""
    return create_literal_table(
        spark, learned.items(), "measure string, train_median double"
    )


def missing_counts(rows: DataFrame) -> DataFrame:
    """Return each measure's data type and null count."""
    column_mapping = {"column_name": "measure", "n_null": "n_missing"}
    return audit_columns(rows.select(*MEASURES)).withColumnsRenamed(column_mapping)


class FittedStudy:
    """Per-item linear models and regression trees, fitted on a model table's training split."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        self.cells = checkpoint_rows(
            aggregate_item_cells(rows.filter(is_observation()), "split_name", "units")
        )
        self.training = self.cells.filter(in_split(TRAIN))
        self.lines, self.nodes = run_concurrently(
            rows.sparkSession,
            lambda fit: checkpoint_rows(fit(self.training, ITEM, PREDICTORS)),
            [linear.fit_cells, trees.fit_trees],
        )

    def comparison(self) -> DataFrame:
        """Return each item's row counts and the validation R-squared of both models."""
        counts = self.rows.groupBy(ITEM).agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_observation() & in_split(TRAIN)).alias("n_train"),
            F.count_if(is_observation() & in_split(VALIDATE)).alias("n_validate"),
        )
        scores = compute_holdout_scores(
            self.cells.filter(in_split(VALIDATE)), self.lines, self.nodes
        )
        return counts.join(scores.select(*ITEM, "linear_r2", "tree_r2"), ITEM, "left")

    def tables(self) -> TableBuilders:
        """Return builders for the model summary tables, keyed by table name."""
        return {
            "linear_summary": lambda: linear.fit_summaries(
                self.training, self.lines, ITEM, PREDICTORS
            ),
            "comparison": self.comparison,
            "linear_coefficients": lambda: linear.coefficient_tests(
                self.lines, ITEM, PREDICTORS
            ),
            "tree_nodes": lambda: summarize_nodes(self.nodes),
        }


def retail_model_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    items: Sequence[int] | None = None,
    seed: int = DEFAULT_SPLIT_SEED,
) -> DataFrame:
    """Build the best sellers' model table: join, clean, derive features, split and impute.

    Writes `rows` (partitioned by split), `train_medians` and `missing_counts`. Returns the rows.
    """
    sales = SplitSales(
        filter_to_best_sellers(RetailTables.read(spark, source), items), seed
    )
    with publishing(spark, output) as output_dir:
        return _write_model_table(sales, output_dir)


def retail_training_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    items: Sequence[int] | None = None,
    seed: int = DEFAULT_SPLIT_SEED,
) -> DataFrame:
    """Write the model table and the chart data for its training split.

    Returns the mean training log sales by item and season, and by item and rain status, along with
    each group's row count across all splits.
    """
    sales = SplitSales(
        filter_to_best_sellers(RetailTables.read(spark, source), items), seed
    )
    with publishing(spark, output) as output_dir:
        rows = _write_model_table(sales, output_dir)
        write_tables(spark, output_dir, _get_chart_builders(rows))

    report_groups = F.create_map(
        F.lit("season"), "season", F.lit("rain"), day_type(F.col("is_raining"))
    )
    return (
        rows.filter(has_target())
        .select(
            *ITEM,
            TARGET,
            "split_name",
            F.explode(report_groups).alias("report", "group_name")
        )
        .groupBy("report", *ITEM, "group_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(in_split(TRAIN)).alias("n_train"),
            F.avg(F.when(in_split(TRAIN), F.col(TARGET))).alias("mean_sales"),
        )
    )


def retail_demand_study(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    items: Sequence[int] | None = None,
    seed: int = DEFAULT_SPLIT_SEED,
) -> DataFrame:
    """Run the full study and return each item's validation R-squared for both models.

    Writes the model table, column profile, model summaries, chart data and model comparison.
    """
    sales = SplitSales(
        filter_to_best_sellers(RetailTables.read(spark, source), items), seed
    )
    with publishing(spark, output) as output_dir:
        rows = _write_model_table(sales, output_dir)
        profile_builders = {
            "column_profile": lambda: profile_value_counts(
                count_column_values(sales.rows(), PROFILED_COLUMNS)
            )
        }
        builders = (
            profile_builders | FittedStudy(rows).tables() | _get_chart_builders(rows)
        )
        return write_tables(spark, output_dir, builders)["comparison"]


def _write_model_table(sales: SplitSales, output_dir: str) -> DataFrame:
    """Write the imputed rows, null counts and training medians, and return the imputed rows."""
    unimputed_rows = sales.rows()
    train_medians = sales.training_medians()
    spark = unimputed_rows.sparkSession
    write_args = [
        (fill_missing(unimputed_rows, train_medians), output_dir, "rows", "split_name"),
        (missing_counts(unimputed_rows), output_dir, "missing_counts"),
        (
            build_median_table(spark, train_medians).coalesce(1),
            output_dir,
            "train_medians",
        ),
    ]
    return run_concurrently(spark, lambda args: write_table(*args), write_args)[0]


def _get_chart_builders(rows: DataFrame) -> TableBuilders:
    train_rows = rows.filter(in_split(TRAIN))
    cold_weather_item_rows = train_rows.filter(F.col("item_nbr") == COLD_WEATHER_ITEM)
    return {
        "box_plots": lambda: compute_units_box_plots(train_rows),
        "season_summary": lambda: compute_season_means(train_rows),
        "rain_summary": lambda: compute_rain_means(train_rows),
        "temperature_summary": lambda: compute_temperature_means(train_rows),
        "cold_weather_view": lambda: compute_temperature_means(cold_weather_item_rows),
    }
