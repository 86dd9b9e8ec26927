"""Source table schemas and the readers that enforce them."""

import re
from collections.abc import Iterable, Sequence
from contextlib import suppress

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stormsieve.errors import MissingInputError, SchemaError
from stormsieve.functions.weather import REPORT_FIELDS
from stormsieve.sources.files import exists

SCHEMAS: dict[str, dict[str, str]] = {
    "daily_units": {
        "cal_date": "date",
        "store_nbr": "bigint",
        "item_nbr": "bigint",
        "units": "bigint",
    },
    "store_stations": {"store_nbr": "bigint", "station_nbr": "bigint"},
    "station_weather": {
        "station_nbr": "bigint",
        "cal_date": "date",
        **dict.fromkeys(REPORT_FIELDS, "string"),
    },
    "log_lines": {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
    "feature_dictionary": {
        "entry_no": "bigint",
        "feature_number": "string",
        "feature_name": "string",
    },
    "scoring_payloads": {
        "payload_id": "bigint",
        "captured_at": "timestamp_ntz",
        "calls": "array<struct<feature_name:string,call_count:double>>",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return a table's schema as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())


def table_path(source_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under `source_dir`."""
    return f"{source_dir}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one of the declared tables from a source directory."""
    return read_validated_parquet(spark, table_path(source_dir, table), table)


def read_validated_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet with a table's declared schema, ignoring extra columns.

    The file schema is validated first, because Spark would fill a missing column with nulls.
    Timestamps stored with a time zone are accepted and read as UTC. Partition columns exist only
    in directory names and are read with their declared types.
    """
    try:
        inferred_df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(
                f"Table {table} is missing: no Parquet at {path}."
            ) from None
        raise
    actual_types = dict(inferred_df.dtypes)
    mismatches = {
        column: expected_type
        for column, expected_type in SCHEMAS[table].items()
        if actual_types.get(column)
        not in (expected_type, expected_type.removesuffix("_ntz"))
    }
    partition_cols = (
        re.findall(r"/(\w+)=(?=.*/)", inferred_df.inputFiles()[0]) if mismatches else []
    )
    schema_errors = [
        (
            f"column {column} is {actual_types[column]}, not {expected_type}"
            if column in actual_types
            else f"column {column} is missing"
        )
        for column, expected_type in mismatches.items()
        if column not in actual_types or column not in partition_cols
    ]
    if schema_errors:
        raise SchemaError(f"Table {table} at {path}: {'; '.join(schema_errors)}.")
    return (
        spark.read.schema(get_schema_ddl(table)).parquet(path).select(*SCHEMAS[table])
    )


def stream_table(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `input_dir` with a table's declared schema.

    The directory must exist. If it already contains files, their schema is validated.
    """
    if not exists(spark, input_dir):
        raise MissingInputError(
            f"The folder {input_dir}, in which {table} arrives, does not exist."
        )
    with suppress(MissingInputError):
        read_validated_parquet(spark, input_dir, table)
    reader = spark.readStream.schema(get_schema_ddl(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
