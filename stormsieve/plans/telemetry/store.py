"""Incrementally ingest log files into a store of deduplicated samples.

A store contains the `samples` table and the `files` ledger. A merge writes its samples first, then
commits by writing its ledger entries. Uncommitted batches are ignored and overwritten by the next
merge.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.operators.joins import filter_new_rows
from stormsieve.operators.ordered import with_running_totals
from stormsieve.operators.sizing import collect_at_most
from stormsieve.plans.telemetry.lines import parse_lines
from stormsieve.plans.telemetry.samples import (
    SAMPLE_KEY,
    first_record_aggregates,
    with_fingerprint,
)
from stormsieve.sources.batches import AppendTable
from stormsieve.sources.logs import list_logs, read_logs
from stormsieve.sources.scratch import stored
from stormsieve.sources.tables import create_literal_table

SAMPLES = AppendTable(
    "samples",
    "label int, fingerprint binary, apis array<string>, counts array<double>, file_name string",
)
FILES = AppendTable(
    "files", "file_name string, n_parsed long, n_inserted long, n_known long"
)


def merge_new_logs(spark: SparkSession, logs_path: str, store_path: str) -> int:
    """Merge unprocessed log files into the store and return the number of files merged.

    Files whose names are already in the ledger are skipped, so the merge is idempotent. A new
    sample found in several files is attributed to the file whose name sorts first.
    """
    log_files = list_logs(spark, logs_path)
    files_df = create_literal_table(
        spark, [(name,) for name in log_files], "file_name string"
    )
    unmerged_df = files_df.join(FILES.read(spark, store_path), "file_name", "left_anti")
    new_files = [
        name for (name,) in collect_at_most(unmerged_df, len(log_files), "new files")
    ]
    if not new_files:
        return 0

    batch_id = len(FILES.batches(spark, store_path))
    records = parse_lines(read_logs(spark, logs_path, new_files).drop("line_id"))
    per_file = stored(
        with_fingerprint(records)
        .groupBy(*SAMPLE_KEY, "file_name")
        .agg(*first_record_aggregates(), F.count("*").alias("n_lines"))
    )
    new_samples = filter_new_rows(
        per_file, SAMPLES.read(spark, store_path, before=batch_id), SAMPLE_KEY
    )
    deduplicated = new_samples.groupBy(SAMPLE_KEY).agg(
        *first_record_aggregates(), F.min("file_name").alias("file_name")
    )
    inserted = SAMPLES.write(deduplicated, store_path, batch_id)
    FILES.write(
        _build_ledger_entries(unmerged_df, per_file, inserted), store_path, batch_id
    )
    return len(new_files)


def read_stored_samples(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the deduplicated samples from all committed batches."""
    return SAMPLES.read(spark, store_path, before=len(FILES.batches(spark, store_path)))


def build_merge_report(spark: SparkSession, store_path: str) -> DataFrame:
    """Return each merged file's ingestion counts and the cumulative `store_size` after it."""
    ledger = FILES.history(spark, store_path)
    store_size = (F.col("n_inserted_before") + F.col("n_inserted")).alias("store_size")
    running_totals = with_running_totals(
        ledger, [], ["batch", "file_name"], ["n_inserted"]
    )
    return running_totals.select(*ledger.drop("batch").columns, store_size)


def _build_ledger_entries(
    files: DataFrame, per_file: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Count parsed lines and samples per file, including files that have none."""
    return (
        files.selectExpr("file_name", "0 AS n_parsed", "0 AS n_held", "0 AS n_inserted")
        .union(per_file.selectExpr("file_name", "n_lines", "1", "0"))
        .union(inserted.selectExpr("file_name", "0", "0", "1"))
        .groupBy("file_name")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_parsed", "n_held", "n_inserted"))
        )
        .withColumn("n_known", F.col("n_held") - F.col("n_inserted"))
    )
