"""Deduplicate log records into samples (distinct label and features pairs) and assign splits.

Deduplication runs before missing features are zero-filled, so an explicit zero produces a
distinct sample. `zero_fill_twins` lists the samples that differ only in this way.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.functions.sparse import SUMMARY_FEATURES, entries, fingerprint
from stormsieve.operators.boosting import with_class_weights
from stormsieve.operators.joins import GROUP_ROWS, join_group_summary
from stormsieve.operators.splits import (
    STRATIFIED_SEED,
    STRATIFIED_FRACTIONS,
    TRAIN,
    in_split,
    split_stratified,
)
from stormsieve.plans.telemetry.dictionary import build_name_lookup
from stormsieve.plans.telemetry.lines import parse_lines, read_parsed_lines
from stormsieve.sources.scratch import checkpoint_rows
from stormsieve.sources.tables import read_table

SAMPLE_KEY = ["label", "fingerprint"]
ALL_FILES = "ALL"
# 2^14 registers give a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14


def with_fingerprint(records: DataFrame) -> DataFrame:
    """Add the `fingerprint` of each record's features."""
    return records.withColumn(
        "fingerprint", fingerprint(F.col("apis"), F.col("counts"))
    )


def first_record_aggregates() -> list[Column]:
    """Return `first` aggregates for the feature arrays, which are constant per fingerprint."""
    return [F.first(name).alias(name) for name in ("apis", "counts")]


def deduplicate_samples(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate records by label and fingerprint, computing any extra `aggregates` per group.

    Partial aggregation merges duplicates before the shuffle, so frequent lines do not cause skew.
    If the caller drops `apis` and `counts`, they are pruned before the shuffle.
    """
    # Arrays force a sort-based aggregation, which is fast only with a high-cardinality first key.
    grouped = with_fingerprint(records).groupBy("fingerprint", "label")
    samples = grouped.agg(*first_record_aggregates(), *aggregates)
    return samples.select(*SAMPLE_KEY, *samples.drop(*SAMPLE_KEY).columns)


def read_samples(spark: SparkSession, source: str, batched: bool = False) -> DataFrame:
    """Read deduplicated samples from `log_lines`, using the lowest line id as `sample_id`."""
    records = read_parsed_lines(spark, source, batched)
    return deduplicate_samples(records, F.min("line_id").alias("sample_id"))


def with_split(samples: DataFrame, seed: int = STRATIFIED_SEED) -> DataFrame:
    """Add a stratified 65/15/20 `split_name`, determined only by sample content and the seed."""
    return split_stratified(samples, SAMPLE_KEY, seed=seed)


def dedup_samples(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per sample, with the number of lines and files in which it occurs."""
    return (
        with_fingerprint(read_parsed_lines(spark, source))
        .groupBy(*SAMPLE_KEY, F.size("apis").alias("n_features"))
        .agg(
            F.min("line_id").alias("sample_id"),
            F.count("*").alias("n_lines"),
            F.count_distinct("file_name").alias("n_files"),
        )
        .select("sample_id", "label", "n_features", "n_lines", "n_files")
    )


def split_samples(
    spark: SparkSession, source: str, seed: int = STRATIFIED_SEED
) -> DataFrame:
    """Return the label and split assignment for each sample."""
    samples = read_samples(spark, source).select("sample_id", *SAMPLE_KEY)
    return with_split(samples, seed).drop("fingerprint")


def class_weights(spark: SparkSession, source: str) -> DataFrame:
    """Compute each label's training weight to offset class imbalance."""
    class_sizes = (
        split_samples(spark, source)
        .groupBy("label")
        .agg(
            F.count("*").alias("n_samples"),
            F.count_if(in_split(TRAIN)).alias("n_train"),
        )
    )
    return with_class_weights(class_sizes.filter(F.col("n_train") > 0), size="n_train")


def label_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find feature sets labelled both benign and malware. Deduplication keeps one per label."""
    is_benign = F.col("label") == 0
    is_malware = F.col("label") == 1
    return (
        with_fingerprint(read_parsed_lines(spark, source))
        .groupBy("fingerprint")
        .agg(
            F.min(F.when(is_benign, F.col("line_id"))).alias("benign_id"),
            F.min(F.when(is_malware, F.col("line_id"))).alias("malware_id"),
            F.count_if(is_benign).alias("n_benign_lines"),
            F.count_if(is_malware).alias("n_malware_lines"),
            F.max(F.size("apis")).alias("n_features"),
        )
        .dropna(subset=["benign_id", "malware_id"])
        .drop("fingerprint")
    )


def zero_fill_twins(spark: SparkSession, source: str) -> DataFrame:
    """Find samples that become duplicates after zero-filling and can leak between splits."""
    group_keys = ["label", "filled"]
    nonzero = F.filter(
        entries(F.col("apis"), F.col("counts")), lambda entry: entry["value"] != 0
    )
    samples = checkpoint_rows(
        with_fingerprint(read_parsed_lines(spark, source))
        .withColumn("called", nonzero)
        .groupBy(
            *SAMPLE_KEY,
            fingerprint(F.col("called.key"), F.col("called.value")).alias("filled"),
            (F.size("apis") - F.size("called")).alias("n_zeros"),
        )
        .agg(F.min("line_id").alias("sample_id"))
        .drop("fingerprint")
    )
    duplicate_groups = (
        samples.groupBy(group_keys)
        .agg(F.min("sample_id").alias("group_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
        .withColumn(GROUP_ROWS, F.col("group_size"))
    )
    return join_group_summary(samples, duplicate_groups, group_keys).select(
        "sample_id", "label", "group_id", "group_size", "n_zeros"
    )


def telemetry_dataset_shape(spark: SparkSession, source: str) -> DataFrame:
    """Return a single row with the telemetry dataset's size at each preparation stage."""
    lines = read_table(spark, source, "log_lines")
    is_sample = F.col("is_sample")
    summaries = [
        lines.agg(
            F.count_distinct("file_name").alias("n_files"),
            F.count("*").alias("n_lines"),
        ),
        _explode_samples_and_indices(parse_lines(lines))
        .groupBy(is_sample, "identity")
        .count()
        .agg(
            F.sum(F.when(is_sample, F.col("count"))).alias("n_parsed"),
            F.count_if(is_sample).alias("n_samples"),
            F.count_if(~is_sample).alias("n_features"),
            (F.count_if(~is_sample) + len(["label", *SUMMARY_FEATURES])).alias(
                "n_columns"
            ),
        ),
        build_name_lookup(read_table(spark, source, "feature_dictionary")).agg(
            F.count("*").alias("n_dictionary")
        ),
    ]
    counts = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries
    ).fillna(0)

    def ceil_fraction(total_expr: str, fraction: Fraction) -> Column:
        numerator, denominator = fraction.as_integer_ratio()
        return F.expr(
            f"(({total_expr}) * {numerator} + {denominator - 1}) div {denominator}"
        )

    n_train = (F.col("n_samples") - F.col("n_test") - F.col("n_validation")).alias(
        "n_train"
    )
    return (
        counts.agg(*(F.max(name).alias(name) for name in counts.columns))
        .withColumn("n_test", ceil_fraction("n_samples", STRATIFIED_FRACTIONS[0]))
        .withColumn(
            "n_validation", ceil_fraction("n_samples - n_test", STRATIFIED_FRACTIONS[1])
        )
        .select(*counts.columns, n_train, "n_validation", "n_test")
    )


def approx_distinct_samples(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct sample and API counts, per file and overall, without deduplicating.

    Only HyperLogLog sketches are shuffled. Overall estimates use the union of per-file sketches.
    """
    is_sample = F.col("is_sample")
    identity_hash = F.xxhash64("identity")
    conditions = {"est_samples": is_sample, "est_features": ~is_sample}
    per_file = checkpoint_rows(
        _explode_samples_and_indices(read_parsed_lines(spark, source))
        .groupBy("file_name")
        .agg(
            F.count_if(is_sample).alias("n_parsed"),
            *(
                F.hll_sketch_agg(
                    F.when(condition, identity_hash), SKETCH_LOG_REGISTERS
                ).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    all_files = per_file.agg(
        F.lit(ALL_FILES).alias("file_name"),
        F.coalesce(F.sum("n_parsed"), F.lit(0)).alias("n_parsed"),
        *(F.hll_union_agg(name).alias(name) for name in conditions),
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in conditions}
    return per_file.unionByName(all_files).withColumns(estimates)


def _explode_samples_and_indices(records: DataFrame) -> DataFrame:
    """Explode each record's sample key and feature indices, so both are counted in one pass."""
    sample_key = F.concat("label", F.base64("fingerprint"))
    identities = F.posexplode(F.array_prepend("apis", sample_key)).alias(
        "place", "identity"
    )
    exploded = with_fingerprint(records).select("file_name", identities)
    return exploded.select(
        "file_name", (F.col("place") == 0).alias("is_sample"), "identity"
    )
