"""Helpers for building small source directories and comparing results."""

import csv
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from stormsieve.plans.sql import load_equivalent_sql
from stormsieve.sources.tables import SCHEMAS

CALL_STRUCT = pa.struct({"feature_name": pa.string(), "call_count": pa.float64()})
ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    SCHEMAS["scoring_payloads"]["calls"]: pa.list_(CALL_STRUCT),
}


def build_arrow_table(table: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build a source table in Arrow format from tuples or dicts. Dicts may omit columns."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_source(directory: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write all source tables to a directory as Parquet. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def write_logs(directory: Path, lines: Iterable[tuple[int, str, str]]) -> str:
    """Write rows of `log_lines` as text files."""
    directory.mkdir(parents=True, exist_ok=True)
    for _, file_name, text in sorted(lines):
        with open(directory / file_name, "a", encoding="utf-8") as file:
            file.write(f"{text}\n")
    return str(directory)


def write_dictionary(path: Path, entries: Iterable[Sequence]) -> str:
    """Write feature numbers and names to a CSV file."""
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([("feature_number", "feature_name"), *entries])
    return str(path)


def run_sql(source: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the source tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def run_named_sql(source: str, query_name: str) -> pd.DataFrame:
    """Run one of the library's named SQL queries and return a pandas DataFrame."""
    return run_sql(source, load_equivalent_sql(query_name)).to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema}\n{expected.schema}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"the nulls of {name} differ"
            np.testing.assert_allclose(left, right, rtol=1e-7, atol=2e-9, err_msg=name)
        else:
            assert left.equals(right), f"{name} differs"


def assert_schema(actual: DataFrame, schema: str) -> None:
    """Assert that column names, types and order match the DDL schema."""
    assert actual.schema.simpleString() == StructType.fromDDL(schema).simpleString()


def assert_rows(
    actual: DataFrame, expected: Iterable[Sequence], schema: str | None = None
) -> None:
    """Assert that the DataFrame has exactly the expected rows and matches `schema`, if given."""
    if schema:
        assert_schema(actual, schema)
    table = actual.toArrow()
    records = [dict(zip(table.column_names, row, strict=True)) for row in expected]
    assert_same_rows(table, pa.Table.from_pylist(records, table.schema))


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    exact = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    keys = pa.table({f"key{i}": column for i, column in enumerate(exact + rounded)})
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
