"""Compare per-item models with brute-force reference models fitted on unaggregated rows."""

import math

import numpy as np
import pandas as pd

from stormsieve.plans.retail import models, steps
from stormsieve.plans.retail.tables import PREDICTORS
from tests.brute_force import Line, Tree, r_squared, sse, two_sided_p
from tests.support import assert_rows, run_named_sql

TERMS = ["intercept", *PREDICTORS]
CP = 0.001


def get_features_and_target(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return rows[PREDICTORS].to_numpy(float), rows["units_log"].to_numpy()


def group_observations_by_item(source: str):
    return run_named_sql(source, "observations").groupby("item_nbr")


def split_observations_by_date(source: str):
    """Yield each item with its train, validation and test rows, split chronologically."""
    rows = run_named_sql(source, "observations")
    date_rank = rows["cal_date"].rank(method="dense")
    n_days = rows["cal_date"].nunique()
    rows["period"] = (date_rank > n_days * 3 // 5).astype(int) + (
        date_rank > n_days * 4 // 5
    )
    for item, item_rows in rows.groupby("item_nbr"):
        yield item, *(item_rows[item_rows["period"] == period] for period in range(3))


def get_scoring_inputs(source: str, item: int) -> tuple[list[tuple], np.ndarray]:
    sales = run_named_sql(source, "demand_features")
    sales = sales[(sales["item_nbr"] == item) & sales["tavg"].notna()]
    output_rows = sales[
        ["cal_date", "store_nbr", "item_nbr", "units", "tavg", "is_raining"]
    ]
    output_rows = output_rows.astype(object).where(output_rows.notna(), None)
    return list(output_rows.itertuples(index=False)), get_features_and_target(sales)[0]


def compute_expected_coefficients(source: str):
    for item, rows in group_observations_by_item(source):
        ols = Line(*get_features_and_target(rows))
        for term_index, term in enumerate(TERMS):
            estimate = ols.estimates.get(term_index)
            t_test = (None, None, None)
            if estimate is not None and ols.rss >= 1e-9:
                std_err = math.sqrt(ols.variances[term_index] * ols.rss / ols.degrees)
                t_test = (
                    std_err,
                    estimate / std_err,
                    two_sided_p(estimate / std_err, ols.degrees),
                )
            yield item, term, len(rows), estimate, *t_test


def compute_expected_summaries(source: str):
    for item, rows in group_observations_by_item(source):
        ols = Line(*get_features_and_target(rows))
        tss = sse(get_features_and_target(rows)[1])
        if ols.rss >= 1e-9:
            r2 = 1 - ols.rss / tss
            variance = ols.rss / ols.degrees
            k = len(ols.kept)
            adjusted_r2 = 1 - (1 - r2) * (len(rows) - 1) / ols.degrees
            f_value = (tss - ols.rss) / (k - 1) / variance if k > 1 else None
            quartiles = np.quantile(ols.residuals, [0, 0.25, 0.5, 0.75, 1])
            yield item, len(rows), math.sqrt(
                variance
            ), r2, adjusted_r2, f_value, *quartiles


def test_ols_coefficients_and_t_tests(spark, source):
    assert_rows(
        models.ols_by_item(spark, source), compute_expected_coefficients(source)
    )


def test_fit_summaries(spark, source):
    assert_rows(
        models.ols_fit_summary(spark, source), compute_expected_summaries(source)
    )


def test_model_reports_join_coefficients_with_fit_summaries(
    spark, odd_source, tiny_limits
):
    summaries = {
        item: metrics for item, _, *metrics in compute_expected_summaries(odd_source)
    }
    expected = [
        (*row, *summaries.get(row[0], [None] * 9))
        for row in compute_expected_coefficients(odd_source)
    ]
    assert_rows(steps.linear_model_reports(spark, odd_source), expected)


def test_one_model_per_store_and_item(spark, source):
    groups = run_named_sql(source, "observations").groupby(["store_nbr", "item_nbr"])
    expected = [
        (
            *key,
            len(rows),
            *map(Line(*get_features_and_target(rows)).estimates.get, range(4)),
        )
        for key, rows in groups
    ]
    assert_rows(models.ols_by_store_item(spark, source), expected)


def test_linear_predictions(spark, odd_source, any_limits):
    expected = []
    for item, rows in group_observations_by_item(odd_source):
        sales, x = get_scoring_inputs(odd_source, item)
        expected += [
            (*sale, y)
            for sale, y in zip(sales, Line(*get_features_and_target(rows)).predict(x))
        ]
    assert_rows(models.predict_linear(spark, odd_source), expected)


def tree_nodes(source: str):
    for item, rows in group_observations_by_item(source):
        for node in Tree.grow(*get_features_and_target(rows)).pruned(CP).nodes():
            split_feature = PREDICTORS[node.column] if node.children else None
            n = len(node.y)
            yield item, node.node_id, split_feature, node.cut, n, n / len(
                rows
            ), node.y.mean()


def test_tree_nodes(spark, source):
    assert_rows(models.tree_by_item(spark, source), tree_nodes(source))


def test_tree_rules_select_node_rows(spark, odd_source):
    rows_by_item = dict(list(group_observations_by_item(odd_source)))
    nodes = steps.tree_rules(spark, odd_source).collect()
    assert len(nodes) == len(list(tree_nodes(odd_source)))
    for node in nodes:
        rows = rows_by_item[node.item_nbr]
        node_rows = rows.query(node.rule) if node.rule else rows
        assert math.isclose(len(node_rows) / len(rows), node.row_share)
        assert math.isclose(node_rows["y"].mean(), node.mean_y)


def test_tree_predictions(spark, odd_source):
    expected = []
    for item, rows in group_observations_by_item(odd_source):
        sales, x = get_scoring_inputs(odd_source, item)
        leaves = map(Tree.grow(*get_features_and_target(rows)).pruned(CP).leaf_of, x)
        expected += [
            (*sale, leaf.node_id, leaf.y.mean()) for sale, leaf in zip(sales, leaves)
        ]
    assert_rows(models.predict_tree(spark, odd_source), expected)


def test_pruning_path(spark, source):
    expected = []
    for item, rows in group_observations_by_item(source):
        tree = Tree.grow(*get_features_and_target(rows))
        for cp in models.PRUNING_PATH if rows["units"].nunique() > 1 else ():
            leaf_errors = [sse(leaf.y) for leaf in tree.pruned(cp).leaves()]
            expected.append(
                (item, cp, len(leaf_errors), sum(leaf_errors) / sse(tree.y))
            )
    assert_rows(models.tree_pruning_path(spark, source), expected)


def test_cross_validation(spark, source):
    expected = []
    for item, rows in group_observations_by_item(source):
        x, y = get_features_and_target(rows)
        folds = rows["cal_date"].to_numpy("datetime64[D]").astype(int) % 10
        if len(set(y)) < 2 or len(set(folds)) < 2:
            continue
        errors = dict.fromkeys(models.CANDIDATE_CPS, 0.0)
        for holdout in (folds == fold for fold in set(folds)):
            tree = Tree.grow(x[~holdout], y[~holdout])
            for cp in errors:
                errors[cp] += (
                    (y[holdout] - tree.pruned(cp).predict(x[holdout])) ** 2
                ).sum() / sse(y)
        best_cp = max(
            cp for cp, error in errors.items() if error <= min(errors.values()) + 1e-9
        )
        expected += [
            (item, cp, len(y), error, cp == best_cp) for cp, error in errors.items()
        ]
    assert_rows(models.tree_cross_validation(spark, source), expected)


def test_forward_validation(spark, source):
    expected = []
    for item, train, validation, _ in split_observations_by_date(source):
        if len(train) and len(validation):
            x, y = get_features_and_target(validation)
            y_pred = Line(*get_features_and_target(train)).predict(x)
            rss = ((y - y_pred) ** 2).sum()
            expected.append(
                (item, len(train), len(y), rss, sse(y), r_squared(y, y_pred))
            )
    assert_rows(models.forward_validation_r2(spark, source), expected)


def test_model_selection(spark, source):
    def score(model: Line | Tree, rows: pd.DataFrame) -> float | None:
        return r_squared(
            get_features_and_target(rows)[1],
            model.predict(get_features_and_target(rows)[0]),
        )

    expected = []
    for item, train, validation, test in split_observations_by_date(source):
        if len(train) and validation["units"].nunique() > 1:
            ols = Line(*get_features_and_target(train))
            tree = Tree.grow(*get_features_and_target(train)).pruned(CP)
            scores = score(ols, validation), score(tree, validation)
            name, best_model = (
                ("tree", tree) if scores[1] > scores[0] + 1e-9 else ("linear", ols)
            )
            expected.append((item, *scores, name, score(best_model, test)))
    assert_rows(models.select_model_test_score(spark, source), expected)
