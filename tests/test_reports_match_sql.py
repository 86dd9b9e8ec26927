"""Test that each report with an equivalent SQL query returns the same rows as that query."""

import pytest

from stormsieve.plans.reports import discover_reports
from stormsieve.plans.sql import SQL_FOLDERS, load_equivalent_sql
from tests.support import assert_same_rows, run_sql

REPORTS = discover_reports()
REPORTS_WITH_SQL = [
    name
    for name in REPORTS
    if any((path / f"{name}.sql").exists() for path in SQL_FOLDERS)
]


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_equivalent_sql(spark, source, name):
    assert_same_rows(
        REPORTS[name](spark, source), run_sql(source, load_equivalent_sql(name))
    )
