"""Compare forecasts and F-tests with reference models fitted on unaggregated rows."""

import numpy as np
import pandas as pd
import pytest

from stormsieve.errors import MissingInputError
from stormsieve.plans.retail.forecast import forecast_demand, retail_demand_forecast
from stormsieve.plans.retail.models import ols_f_test
from stormsieve.plans.retail.tables import PREDICTORS
from stormsieve.plans.sql import load_equivalent_sql
from tests.brute_force import Line, Tree, f_tail_p, sse
from tests.support import assert_rows, run_named_sql, run_sql

OPEN_DAYS_SQL = f"""
    SELECT store_nbr, item_nbr, cal_date, date_trunc('month', cal_date)::DATE AS month_start, tavg,
           isodow(cal_date) >= 6 AS is_weekend, coalesce(preciptotal > 0, false) AS is_raining
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM daily_units)
    JOIN store_stations USING (store_nbr)
    JOIN ({load_equivalent_sql("clean_weather")}) USING (station_nbr)
    ANTI JOIN daily_units USING (store_nbr, item_nbr, cal_date)
    WHERE cal_date IS NOT NULL AND tavg IS NOT NULL
"""


def items_of(source: str):
    for item, item_rows in run_named_sql(source, "observations").groupby("item_nbr"):
        yield item, item_rows[PREDICTORS].to_numpy(float), item_rows["y"].to_numpy()


def test_forecasts_cover_days_without_sales(spark, source, tmp_path):
    forecast_days = run_sql(source, OPEN_DAYS_SQL).to_pandas()
    expected = []
    for item, x, y in items_of(source):
        item_days = forecast_days[forecast_days["item_nbr"] == item]
        predicted_units = {
            name: np.expm1(
                model.predict(item_days[PREDICTORS].to_numpy(float)).clip(0, y.max())
            )
            for name, model in (
                ("line", Line(x, y)),
                ("tree", Tree.grow(x, y).pruned(0.001)),
            )
        }
        daily_forecasts = (
            item_days.assign(**predicted_units)
            .groupby(["store_nbr", "month_start", "cal_date"])[[*predicted_units]]
            .mean()
        )
        for (store, month), month_rows in daily_forecasts.groupby(
            ["store_nbr", "month_start"]
        ):
            expected.append((store, item, month, len(month_rows), *month_rows.sum()))
    schema = "store_nbr long, item_nbr long, month_start date, n_days long"
    schema += ", linear_units double, tree_units double"
    assert_rows(retail_demand_forecast(spark, source, str(tmp_path)), expected, schema)
    saved_forecasts = pd.read_parquet(tmp_path / "version=1" / "forecasts")
    assert len(saved_forecasts) == sum(row[3] for row in expected)


def test_forecast_requires_saved_models(spark, odd_source, tmp_path):
    with pytest.raises(MissingInputError, match="fit-demand"):
        forecast_demand(spark, str(tmp_path), odd_source)


def test_ols_f_test_matches_reference(spark, source):
    expected = []
    for item, x, y in items_of(source):
        ols, f_test = Line(x, y), (None, None)
        if (k := len(ols.kept) - 1) and ols.rss >= 1e-9:
            f_value = max(sse(y) - ols.rss, 0) / k / (ols.rss / ols.degrees)
            f_test = f_value, f_tail_p(f_value, k, ols.degrees)
        expected.append((item, len(y), k, ols.degrees, *f_test))
    schema = "item_nbr long, n_rows long, df_model int, df_residual long"
    assert_rows(
        ols_f_test(spark, source), expected, f"{schema}, f_value double, p_value double"
    )
