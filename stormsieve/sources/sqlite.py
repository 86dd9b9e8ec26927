"""Import the retail tables from a SQLite database file.

The file is opened read-only and must be visible to every executor under the same path. Each task
reads its own range of row IDs, so the import runs in parallel and needs no JDBC jar.
"""

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.errors import MissingInputError, SchemaError
from stormsieve.operators.sizing import get_rows_per_task
from stormsieve.sources.tables import SCHEMAS, table_path

# Map table and column names to their SQLite equivalents.
SQLITE_TABLE_NAMES = {
    "daily_units": "train",
    "store_stations": "key",
    "station_weather": "weather",
}
SQLITE_COLUMN_NAMES = {"cal_date": "date"}
FETCH_ROWS = 10_000


def read_sqlite(spark: SparkSession, db_path: str, table: str) -> DataFrame:
    """Read a retail table with its declared schema. Values that cannot be cast fail the read."""
    if not Path(db_path).is_file():
        raise MissingInputError(f"There is no SQLite file at {db_path}.")
    uri = f"{Path(db_path).resolve().as_uri()}?mode=ro"
    columns = list(SCHEMAS[table])
    # SQLite is dynamically typed, so read values as text and cast them in Spark.
    select_list = ", ".join(
        f"CAST([{SQLITE_COLUMN_NAMES.get(name, name)}] AS TEXT)" for name in columns
    )
    sqlite_table = f"[{SQLITE_TABLE_NAMES[table]}]"
    query = f"SELECT {select_list} FROM {sqlite_table} WHERE rowid BETWEEN ? AND ?"
    try:
        with closing(sqlite3.connect(uri, uri=True)) as connection:
            connection.execute(query, (1, 0))
            min_rowid, max_rowid = (
                connection.execute(
                    f"SELECT {agg_func}(rowid) FROM {sqlite_table}"
                ).fetchone()[0]
                or 0
                for agg_func in ("min", "max")
            )
    except sqlite3.DatabaseError as error:
        raise SchemaError(f"Cannot read {table} from {db_path}: {error}.") from None
    rows_per_task = get_rows_per_task(spark)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(uri, uri=True)) as task_connection:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                cursor = task_connection.execute(
                    query, (start, start + rows_per_task - 1)
                )
                while rows := cursor.fetchmany(FETCH_ROWS):
                    yield pa.record_batch(
                        [pa.array(c, pa.string()) for c in zip(*rows)], columns
                    )

    starts_df = spark.range(
        min_rowid,
        max_rowid + 1,
        rows_per_task,
        numPartitions=(max_rowid - min_rowid) // rows_per_task + 1,
    )
    raw_df = starts_df.mapInArrow(
        read_ranges, ", ".join(f"{name} string" for name in columns)
    )
    return raw_df.select(
        *(F.col(name).cast(dtype) for name, dtype in SCHEMAS[table].items())
    )


def import_sqlite(spark: SparkSession, db_path: str, source_dir: str) -> None:
    """Copy the retail tables to `source_dir` as Parquet. They must not already exist there."""
    tables = {table: read_sqlite(spark, db_path, table) for table in SQLITE_TABLE_NAMES}
    for table, df in tables.items():
        df.write.parquet(table_path(source_dir, table))
