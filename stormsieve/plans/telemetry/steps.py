"""Individual telemetry preparation steps that can be run separately for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.functions.sparse import (
    SUMMARY_FEATURES,
    total_api_calls,
    unique_apis_used,
)
from stormsieve.plans.telemetry.lines import read_parsed_lines
from stormsieve.plans.telemetry.prepare import describe_splits, write_splits
from stormsieve.plans.telemetry.samples import read_samples
from stormsieve.plans.telemetry.vocabulary import Vocabulary
from stormsieve.sources.scratch import new_scratch_path, stored
from stormsieve.sources.tables import read_table


def line_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the label for each well-formed line."""
    return read_parsed_lines(spark, source).select("line_id", "label")


def line_call_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return the total number of API calls for each well-formed line."""
    total_calls = total_api_calls(F.col("counts")).alias("total_api_calls")
    return read_parsed_lines(spark, source).select("line_id", total_calls)


def line_api_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of distinct APIs called for each well-formed line."""
    api_count = unique_apis_used(F.col("counts")).alias("unique_apis_used")
    return read_parsed_lines(spark, source).select("line_id", api_count)


def zero_filled_samples(spark: SparkSession, source: str) -> DataFrame:
    """Pivot samples to one column per feature index, filling missing features with 0."""
    samples = stored(read_samples(spark, source).drop("fingerprint"))
    return Vocabulary.discover(samples).widen(samples, ["sample_id", "label"])


def model_inputs(spark: SparkSession, source: str) -> DataFrame:
    """Return each sample's label, followed by its named features in classifier input order."""
    samples = stored(read_samples(spark, source).drop("fingerprint"))
    vocabulary = Vocabulary.discover(
        samples, read_table(spark, source, "feature_dictionary")
    )
    return vocabulary.widen(samples, ["sample_id", "label"], SUMMARY_FEATURES)


def export_splits(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export CSV splits from the source tables and return a summary of the written data."""
    lines, dictionary = (
        read_table(spark, source, t) for t in ("log_lines", "feature_dictionary")
    )
    output = output or new_scratch_path(spark, "splits")
    write_splits(lines, dictionary, output)
    return describe_splits(spark, output)
