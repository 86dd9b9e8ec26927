"""Corpus table loading, with deterministic fold assignment and sampling of documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.errors import MissingInputError, SchemaError
from stormsieve.sources.files import exists
from stormsieve.sources.tables import table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "quality"),
    "pages": ("page_id", "url", "html"),
}
SAMPLING_BUCKETS = 2**52


def read_corpus_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read all columns of a source table. Raise if the table or a required column is missing."""
    path = table_path(source, table)
    if not exists(spark, path):
        raise MissingInputError(f"Table {table} is missing: no Parquet at {path}.")
    df = spark.read.parquet(path)
    if missing := [name for name in REQUIRED_COLUMNS[table] if name not in df.columns]:
        raise SchemaError(
            f"Table {table} at {path} has no column {' or '.join(missing)}."
        )
    return df


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate that the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`.

    A null id matches every fold, so a document without an id is always held out from training.
    """
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(True)
    )


def drawn(fraction: Column | float) -> Column:
    """Return a predicate that samples about `fraction` of documents, regardless of table layout."""
    return (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(SAMPLING_BUCKETS))
        < F.lit(SAMPLING_BUCKETS) * fraction
    )
