"""Test that the demand study's reports can be reproduced from the rows it writes."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stormsieve.functions.weather import MEASURES
from stormsieve.plans.retail import steps, study
from stormsieve.plans.retail.sellers import retail_top_item_extract
from stormsieve.plans.retail.tables import JOINED_SALE_COLUMNS, PREDICTORS, RetailTables
from stormsieve.plans.sql import load_equivalent_sql
from tests.brute_force import Line, Tree, r_squared
from tests.support import assert_rows, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def output(spark, odd_source, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("study")
    study.retail_demand_study(spark, odd_source, str(output_dir))
    return output_dir / "version=1"


@pytest.fixture(scope="module")
def rows(output) -> pd.DataFrame:
    return pd.read_parquet(output / "rows")


def get_features_and_target(
    rows: pd.DataFrame, split: str
) -> tuple[np.ndarray, np.ndarray]:
    valid_rows = rows[rows["split_name"] == split].dropna(subset=["units_log", "tavg"])
    return valid_rows[PREDICTORS].to_numpy(float), valid_rows["units_log"].to_numpy()


def fit_reference_models(rows: pd.DataFrame) -> tuple[Line, Tree]:
    return Line(*get_features_and_target(rows, "train")), Tree.grow(
        *get_features_and_target(rows, "train")
    ).pruned(0.001)


def test_models_and_comparison_match_reference_fit_on_train_split(output, rows):
    comparison = pd.read_parquet(output / "comparison").set_index("item_nbr")
    coefficients = pd.read_parquet(output / "linear_coefficients").set_index(
        ["item_nbr", "term"]
    )
    nodes = pd.read_parquet(output / "tree_nodes").set_index(["item_nbr", "node_id"])
    summary = pd.read_parquet(output / "linear_summary").set_index("item_nbr")
    assert sorted(comparison.index) == [5, 9, 45]
    for item, item_rows in rows.groupby("item_nbr"):
        (ols, tree), (x, y) = fit_reference_models(item_rows), get_features_and_target(
            item_rows, "validate"
        )
        scores = [r_squared(y, model.predict(x)) for model in (ols, tree)]
        assert list(comparison.loc[item]) == pytest.approx(
            [len(item_rows), len(tree.y), len(y), *scores]
        )
        assert coefficients.loc[(item, "tavg"), "estimate"] == pytest.approx(
            ols.estimates[1]
        )
        assert summary.loc[item, "res_max"] == pytest.approx(ols.residuals.max())
        assert dict(nodes.loc[item, "n_rows"]) == {
            n.node_id: len(n.y) for n in tree.nodes()
        }


def test_chart_data_uses_train_split(output, rows):
    train = rows.query("split_name == 'train' and units >= 0")
    for name, group_column, chart_rows in (
        ("season_summary", "season", train),
        ("rain_summary", "is_raining", train),
        ("temperature_summary", "tavg", train),
        ("cold_weather_view", "tavg", train.query("item_nbr == 45")),
    ):
        actual = pd.read_parquet(output / name).set_index(["item_nbr", group_column])[
            "mean_sales"
        ]
        expected = chart_rows.groupby(["item_nbr", group_column])["units_log"].mean()
        assert dict(actual) == pytest.approx(dict(expected))
    box_plots = pd.read_parquet(output / "box_plots").set_index("variable_name")
    assert dict(box_plots["q3"]) == pytest.approx(
        dict(train[["units", "units_log"]].quantile(0.75))
    )


def test_output_rows_match_joined_sales_with_only_nulls_imputed(
    spark, odd_source, output
):
    joined_sql = (
        f"({load_equivalent_sql('cleaned_sales')}) WHERE item_nbr IN (5, 9, 45)"
    )
    impute_exprs = ", ".join(
        f"coalesce({name}, (SELECT train_median FROM '{output}/train_medians/*.parquet' "
        f"WHERE measure = '{name}')) AS {name}"
        for name in MEASURES
    )
    expected = run_sql(
        odd_source, f"SELECT * REPLACE ({impute_exprs}) FROM {joined_sql}"
    )
    output_df = spark.read.parquet(f"{output}/rows")
    assert_same_rows(output_df.select(*JOINED_SALE_COLUMNS, *MEASURES), expected)
    assert (
        len(pd.read_parquet(output / "rows" / "split_name=train"))
        == len(expected) * 3 // 5
    )

    null_counts = (
        run_sql(odd_source, f"SELECT * FROM {joined_sql}")
        .to_pandas()[list(MEASURES)]
        .isna()
        .sum()
    )
    for name, key in (("missing_counts", "measure"), ("column_profile", "column_name")):
        reported_counts = pd.read_parquet(output / name).set_index(key)["n_missing"]
        assert dict(reported_counts[list(MEASURES)]) == dict(null_counts)


def test_medians_and_rain_flags_are_computed_before_imputation(spark, odd_source):
    unimputed = study.SplitSales(RetailTables.read(spark, odd_source)).rows().toPandas()
    train_medians = unimputed.query("split_name == 'train'")[list(MEASURES)].median()
    expected_medians = train_medians.astype(object).where(train_medians.notna(), None)
    assert_rows(steps.learned_medians(spark, odd_source), expected_medians.items())
    imputed = steps.filled_sales(spark, odd_source).toPandas()
    assert imputed["is_raining"].sum() == (unimputed["preciptotal"] > 0).sum()
    expected_totals = unimputed.fillna(train_medians.dropna())[list(MEASURES)].sum()
    assert dict(imputed[list(MEASURES)].sum()) == pytest.approx(dict(expected_totals))


def test_model_table_rerun_reproduces_study_rows(spark, odd_source, output, tmp_path):
    study.retail_model_table(spark, odd_source, str(tmp_path), items=[100], seed=7)
    rerun_df = study.retail_model_table(spark, odd_source, str(tmp_path))
    assert_same_rows(
        rerun_df, spark.read.parquet(f"{output}/rows").select(rerun_df.columns)
    )


def test_training_reports(spark, odd_source, rows):
    sales = rows.query("units >= 0")
    sales = sales.assign(rain=np.where(sales["is_raining"], "Rainy Day", "Clear Day"))
    expected = []
    for report in ("season", "rain"):
        for (item, category), group in sales.groupby(["item_nbr", report]):
            y_train = group.query("split_name == 'train'")["units_log"]
            expected.append(
                (report, item, category, len(group), len(y_train), y_train.mean())
            )
    assert_rows(study.retail_training_reports(spark, odd_source), expected)


def test_standalone_best_seller_comparison_matches_study_output(
    spark, odd_source, output
):
    comparison_rows = pd.read_parquet(output / "comparison").itertuples()
    expected = [
        (f"Product {row.item_nbr}", row.linear_r2, row.tree_r2)
        for row in comparison_rows
    ]
    assert_rows(steps.best_seller_comparison(spark, odd_source), expected)


def test_validation_results_match_reference_fit_on_item_subsets(spark, odd_source):
    subsets = steps.item_subsets(spark, odd_source).toPandas()
    expected_predictions, expected_scores = [], []
    for item, item_rows in subsets.groupby("item_nbr"):
        if len(get_features_and_target(item_rows, "train")[1]):
            x, y = get_features_and_target(item_rows, "validate")
            model_predictions = [
                model.predict(x) for model in fit_reference_models(item_rows)
            ]
            expected_predictions += [
                (item, *values) for values in zip(y, *model_predictions)
            ]
            expected_scores.append(
                (item, *(r_squared(y, y_pred) for y_pred in model_predictions))
            )
    predictions_df = steps.validation_predictions(spark, odd_source).dropna(
        subset="units_log"
    )
    columns = ("item_nbr", "units_log", "linear_prediction", "tree_prediction")
    assert_rows(predictions_df.select(*columns), expected_predictions)
    scores_df = steps.validation_scores(spark, odd_source).where(F.col("n_train") > 0)
    assert_rows(scores_df.select("item_nbr", "linear_r2", "tree_r2"), expected_scores)


def test_item_list_overrides_best_sellers(spark, odd_source):
    extract_df = retail_top_item_extract(spark, odd_source, items=[100, 21])
    assert_rows(extract_df.select("item_nbr").distinct(), [(21,), (100,)])


def test_study_returns_no_rows_for_empty_source(spark, empty_source):
    assert study.retail_demand_study(spark, empty_source).isEmpty()
