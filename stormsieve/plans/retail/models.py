"""Per-item linear regression and regression tree models of log sales, with forecast evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormsieve.functions.numeric import EPSILON, snap_to_zero
from stormsieve.operators import linear, trees
from stormsieve.operators.cells import to_cells
from stormsieve.operators.metrics import r_squared
from stormsieve.operators.sizing import collect_distinct_days, repartition_by_keys
from stormsieve.operators.splits import (
    TEST,
    TRAIN,
    VALIDATE,
    in_split,
    split_chronologically,
)
from stormsieve.operators.trees import TreeRules
from stormsieve.plans.retail.tables import (
    ITEM,
    PREDICTORS,
    SALE_COLUMNS,
    STORE_DAY,
    TARGET,
    RetailTables,
    has_target,
)
from stormsieve.sources.scratch import checkpoint_rows

COEFFICIENT_NAMES = {
    "b_intercept": "intercept",
    "b_tavg": "b_tavg",
    "b_is_weekend": "b_weekend",
    "b_is_raining": "b_raining",
}
# Complexity parameter (cp) values for the pruning path and the cross-validation grid.
PRUNING_PATH = (0.001, 0.003, 0.01, 0.03, 0.1)
CANDIDATE_CPS = (0.001, 0.01, 0.1)
N_FOLDS = 10


def aggregate_item_cells(observations: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate observations into cells grouped by item, `extra_keys` and predictor values."""
    return to_cells(observations, [*ITEM, *extra_keys, *PREDICTORS], TARGET)


def select_coefficients(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select each linear model's row count and coefficients. Dropped terms are null."""
    return models.select(
        *keys,
        "n_rows",
        *(
            snap_to_zero(F.col(column)).alias(name)
            for column, name in COEFFICIENT_NAMES.items()
        ),
    )


def compute_holdout_scores(
    cells: DataFrame, linear_models: DataFrame, tree_nodes: DataFrame
) -> DataFrame:
    """Score the cells with both models and return `linear_r2` and `tree_r2` per item and split."""
    scored = linear.predict(cells, linear_models, ITEM, PREDICTORS, "linear")
    scored = trees.predict(scored, tree_nodes, ITEM, PREDICTORS, "tree")
    return r_squared(scored, [*ITEM, "split_name"], ["linear", "tree"])


def ols_by_item(spark: SparkSession, source: str) -> DataFrame:
    """Fit a linear demand model per item and test each coefficient for significance."""
    observations = RetailTables.read(spark, source).observations()
    models = linear.fit_rows(observations, ITEM, PREDICTORS, TARGET)
    return linear.coefficient_tests(models, ITEM, PREDICTORS)


def ols_fit_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each item's linear fit: residual quartiles and error, R-squared and F-statistic."""
    cells = checkpoint_rows(
        aggregate_item_cells(RetailTables.read(spark, source).observations(), "units")
    )
    models = checkpoint_rows(linear.fit_cells(cells, ITEM, PREDICTORS))
    return linear.fit_summaries(cells, models, ITEM, PREDICTORS)


def ols_f_test(spark: SparkSession, source: str) -> DataFrame:
    """Run an F-test of overall significance on each item's linear demand model."""
    observations = RetailTables.read(spark, source).observations()
    return linear.f_tests(linear.fit_rows(observations, ITEM, PREDICTORS, TARGET), ITEM)


def ols_by_store_item(spark: SparkSession, source: str) -> DataFrame:
    """Fit an unpooled linear demand model for each store-item pair."""
    tables = RetailTables.read(spark, source)
    keys = ["store_nbr", *ITEM]
    # Repartition first: each weather join task has few rows per store-item pair, so the partially
    # aggregated moments would be larger than the rows themselves.
    observations = repartition_by_keys(
        tables.observations(), keys, tables.sales.count()
    )
    return select_coefficients(
        linear.fit_rows(observations, keys, PREDICTORS, TARGET), keys
    )


def predict_linear(spark: SparkSession, source: str) -> DataFrame:
    """Score each sale with its item's linear model, including sales with null units."""
    tables = RetailTables.read(spark, source)
    models = linear.fit_rows(tables.observations(), ITEM, PREDICTORS, TARGET)
    return linear.predict(
        _select_scorable_rows(tables), models, ITEM, PREDICTORS
    ).select(
        *SALE_COLUMNS,
        "tavg",
        "is_raining",
        snap_to_zero(F.col("prediction")).alias("prediction"),
    )


def summarize_nodes(nodes: DataFrame) -> DataFrame:
    """Return each node's split rule, row count, share of its item's rows and mean target."""
    row_share = (F.col("n_rows") / F.col("root_rows")).alias("row_share")
    return nodes.select(
        *ITEM, "node_id", "split_on", "cut", "n_rows", row_share, "mean_y"
    )


def tree_by_item(
    spark: SparkSession, source: str, rules: TreeRules = TreeRules()
) -> DataFrame:
    """Fit and prune a regression tree per item, and return its nodes."""
    cells = aggregate_item_cells(RetailTables.read(spark, source).observations())
    return summarize_nodes(trees.fit_trees(cells, ITEM, PREDICTORS, rules))


def predict_tree(
    spark: SparkSession, source: str, rules: TreeRules = TreeRules()
) -> DataFrame:
    """Score each sale with its item's pruned tree, including sales with null units."""
    tables = RetailTables.read(spark, source)
    nodes = trees.fit_trees(
        aggregate_item_cells(tables.observations()), ITEM, PREDICTORS, rules
    )
    scored = trees.predict(_select_scorable_rows(tables), nodes, ITEM, PREDICTORS)
    return scored.select(*SALE_COLUMNS, "tavg", "is_raining", "leaf_id", "prediction")


def tree_pruning_path(
    spark: SparkSession, source: str, cps: Sequence[float] = PRUNING_PATH
) -> DataFrame:
    """Return the leaf count and relative error per item and cp, excluding zero-variance items."""
    cells = aggregate_item_cells(RetailTables.read(spark, source).observations())
    return (
        trees.fit_trees(cells, ITEM, PREDICTORS, cps=cps)
        .filter(F.col("split_on").isNull() & (F.col("root_sse") > 0))
        .groupBy(*ITEM, "cp")
        .agg(
            F.count("*").cast("int").alias("n_leaves"),
            snap_to_zero(F.sum("sse") / F.max("root_sse")).alias("rel_error"),
        )
    )


def tree_cross_validation(
    spark: SparkSession, source: str, cps: Sequence[float] = CANDIDATE_CPS
) -> DataFrame:
    """Choose each item's cp by ten-fold cross-validation, preferring the simpler tree in a tie.

    Folds are assigned by date, because sales on the same day share weather features.
    """
    fold = F.pmod(F.unix_date("cal_date"), N_FOLDS)
    observations = (
        RetailTables.read(spark, source).observations().withColumn("fold", fold)
    )
    cv_errors = trees.cross_validate(
        aggregate_item_cells(observations, "fold"), ITEM, PREDICTORS, N_FOLDS, cps
    )
    item_window = Window.partitionBy(ITEM)
    is_lowest = F.col("cv_error") <= F.min("cv_error").over(item_window) + EPSILON
    best_cp = F.max(F.when(F.col("is_lowest"), F.col("cp"))).over(item_window)
    return cv_errors.withColumn("is_lowest", is_lowest).select(
        *cv_errors.columns, (F.col("cp") == best_cp).alias("chosen")
    )


def forward_validation_r2(spark: SparkSession, source: str) -> DataFrame:
    """Validate each item's linear model out of time: fit on earlier days, score on later ones."""
    cells = _build_chronological_cells(spark, source)
    models = checkpoint_rows(
        linear.fit_cells(cells.filter(in_split(TRAIN)), ITEM, PREDICTORS)
    )
    scored = linear.predict(
        cells.filter(in_split(VALIDATE)), models, ITEM, PREDICTORS, "linear"
    )
    return (
        r_squared(scored, ITEM, ["linear"])
        .join(models.select(*ITEM, F.col("n_rows").alias("n_train")), ITEM)
        .select(
            *ITEM,
            "n_train",
            F.col("n_rows").alias("n_validate"),
            F.col("linear_rss").alias("rss"),
            "tss",
            F.col("linear_r2").alias("r2"),
        )
    )


def select_model_test_score(spark: SparkSession, source: str) -> DataFrame:
    """Select each item's best model on the validation period and score it on the test period."""
    cells = _build_chronological_cells(spark, source)
    train_cells = cells.filter(in_split(TRAIN))
    scores = compute_holdout_scores(
        cells.filter(~in_split(TRAIN)),
        linear.fit_cells(train_cells, ITEM, PREDICTORS),
        trees.fit_trees(train_cells, ITEM, PREDICTORS),
    )
    pivoted_scores = scores.groupBy(ITEM).agg(
        *(
            F.max(F.when(in_split(split), F.col(f"{model}_r2"))).alias(
                f"{model}_{split}"
            )
            for model in ("linear", "tree")
            for split in (VALIDATE, TEST)
        )
    )
    is_tree_better = F.col("tree_validate") - F.col("linear_validate") > EPSILON
    return pivoted_scores.dropna(subset="linear_validate").select(
        *ITEM,
        F.col("linear_validate").alias("linear_r2"),
        F.col("tree_validate").alias("tree_r2"),
        F.when(is_tree_better, "tree").otherwise("linear").alias("winner"),
        F.when(is_tree_better, F.col("tree_test"))
        .otherwise(F.col("linear_test"))
        .alias("test_r2"),
    )


def _select_scorable_rows(tables: RetailTables) -> DataFrame:
    return (
        tables.demand()
        .filter(F.col("tavg").isNotNull())
        .select(*SALE_COLUMNS, *PREDICTORS)
    )


def _build_chronological_cells(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate observations into cells per item and chronological split.

    Collecting the dates only requires joining one row per store and day.
    """
    is_usable = F.col("item_nbr").isNotNull() & has_target()
    tables = RetailTables.read(spark, source).sales_where(is_usable)
    store_days_with_tavg = tables.cleaned(["tavg"]).store_days().dropna(subset="tavg")
    store_days_with_sales = tables.sales.select(STORE_DAY).distinct()
    days = collect_distinct_days(
        store_days_with_sales.join(store_days_with_tavg, STORE_DAY), "cal_date"
    )
    observations = split_chronologically(tables.observations(), "cal_date", days)
    return checkpoint_rows(aggregate_item_cells(observations, "split_name"))
