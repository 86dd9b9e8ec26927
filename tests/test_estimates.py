"""Test that approximate reports stay within their documented error bounds."""

import numpy as np
import pandas as pd

from stormsieve.plans.retail.profiles import approx_profile_quantiles
from stormsieve.plans.retail.sellers import approx_best_sellers
from stormsieve.plans.telemetry.samples import approx_distinct_samples
from stormsieve.plans.telemetry.usage import approx_call_quantiles
from tests.support import run_named_sql, write_source


def assert_near_quantile(row, values: pd.Series, rank_error: float) -> None:
    assert row.n_values == len(values)
    if values.empty:
        assert row.estimate is None
        return
    assert (values == row.estimate).any()
    assert (values < row.estimate).sum() <= (row.pct / 100 + rank_error) * len(
        values
    ) + 1
    assert (values <= row.estimate).sum() >= (row.pct / 100 - rank_error) * len(
        values
    ) - 1


def test_profile_quantiles(spark, source):
    values = run_named_sql(source, "sale_values").dropna()
    rows = approx_profile_quantiles(spark, source).collect()
    assert len(rows) == len({(row.column_name, row.pct) for row in rows}) == 54
    for row in rows:
        assert_near_quantile(
            row, values["value"][values["column_name"] == row.column_name], 0.0005
        )


def test_call_quantiles(spark, source):
    calls_pdf = run_named_sql(source, "parse_sparse_lines").query("feature_value > 0")
    groups = calls_pdf.groupby(["feature_index", "label"])["feature_value"]
    rows = approx_call_quantiles(spark, source).collect()
    assert len(rows) == 3 * len(groups)
    for row in rows:
        assert_near_quantile(
            row, groups.get_group((row.feature_index, row.label)), 0.001
        )


def test_distinct_samples(spark, source):
    lines_pdf = run_named_sql(source, "parsed_lines")
    lines_by_file = dict(list(lines_pdf.groupby("file_name")), ALL=lines_pdf)
    rows = approx_distinct_samples(spark, source).collect()
    assert sorted(row.file_name for row in rows) == sorted(lines_by_file)
    for row in rows:
        file_pdf = lines_by_file[row.file_name]
        samples = set(
            zip(
                file_pdf["label"],
                map(tuple, file_pdf["apis"]),
                map(tuple, file_pdf["counts"]),
            )
        )
        assert row.n_parsed == len(file_pdf)
        for estimate, exact_count in (
            (row.est_samples, len(samples)),
            (row.est_features, file_pdf["apis"].explode().nunique()),
        ):
            assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_best_sellers_with_high_item_cardinality(spark, tmp_path):
    items = np.arange(1, 40_001)
    units = 200_000 // items + 20
    sales = [(None, None, item, units_sold) for item, units_sold in zip(items, units)]
    sales += [(None, 1, None, 10**6), (None, 1, 1, -(10**6)), (None, 1, 2, None)]
    rows = approx_best_sellers(
        spark, write_source(tmp_path, daily_units=sales)
    ).collect()
    total = units.sum()
    top_items = {row.item_nbr for row in rows}
    assert (
        set(items[units >= 0.001 * total])
        <= top_items
        <= set(items[units >= 0.0009 * total])
    )
    for row in rows:
        assert row.all_units == total
        assert row.est_units == units[row.item_nbr - 1]


def test_no_best_sellers_without_sales(spark, empty_source):
    assert approx_best_sellers(spark, empty_source).isEmpty()
