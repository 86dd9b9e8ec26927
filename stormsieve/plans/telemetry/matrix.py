"""Build the feature matrix in wide, CSV and vector formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.errors import SchemaError
from stormsieve.functions.numeric import sum_where
from stormsieve.plans.telemetry.lines import read_parsed_lines
from stormsieve.plans.telemetry.samples import read_samples
from stormsieve.plans.telemetry.vocabulary import (
    Vocabulary,
    explode_vectors,
    build_vocabulary,
)
from stormsieve.sources.csv import read_csv, write_csv
from stormsieve.sources.outputs import publishing, write_table
from stormsieve.sources.scratch import stored
from stormsieve.sources.tables import read_table


def pivot_sparse_wide(spark: SparkSession, source: str) -> DataFrame:
    """Pivot well-formed lines to one column per observed index, with nulls for missing features."""
    records = stored(read_parsed_lines(spark, source).drop("file_name"))
    return Vocabulary.discover(records).widen(
        records, ["line_id", "label"], fill_zeros=False
    )


def feature_vectors(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write sample labels and feature vectors to `vectors`, and the slot order to `features`.

    Returns the written vectors, exploded to one row per sample and slot.
    """
    samples = stored(read_samples(spark, source).drop("fingerprint"))
    vocabulary = build_vocabulary(samples)
    vectors = vocabulary.with_vectors(samples)
    with publishing(spark, output) as folder:
        vocabulary.save(spark, folder)
        written = write_table(
            vectors.select("sample_id", "label", "features"), folder, "vectors"
        )
    slots = explode_vectors(written, "sample_id", "label")
    return slots.select("sample_id", "slot", "slot_value", "label", "n_slots")


def flat_csv_roundtrip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export zero-filled samples with named features to the `flat` CSV and return column totals.

    The files are read back as an external consumer would, using the header and schema inference.
    """
    samples = stored(read_samples(spark, source).select("label", "apis", "counts"))
    vocabulary = Vocabulary.discover(
        samples, read_table(spark, source, "feature_dictionary")
    )
    wide_df = vocabulary.widen(samples, ["label"])
    with publishing(spark, output) as folder:
        write_csv(wide_df, folder, "flat")
        reloaded_df = read_csv(spark, f"{folder}/flat", inferSchema=True)
        if reloaded_df.columns != wide_df.columns:
            raise SchemaError(
                f"The header of {folder}/flat does not read back as it was written."
            )

    feature_columns = [f"cell{slot}" for slot in range(len(vocabulary.indices))]
    value = F.col("value")
    values = F.expr(f"array({', '.join(feature_columns)})").cast("array<double>")
    totals = (
        reloaded_df.toDF("label", *feature_columns)
        .select("label", F.posexplode(values).alias("slot", "value"))
        .groupBy("slot")
        .agg(
            F.count(value).alias("n_rows"),
            F.count_if(value == 0).alias("n_zero"),
            F.sum(value).alias("column_sum"),
            sum_where(F.col("label") == 1, value).alias("malware_sum"),
        )
    )
    return vocabulary.table(spark).join(totals, "slot").drop("slot")
