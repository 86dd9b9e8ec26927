"""Map feature indices to API names using the feature dictionary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormsieve.functions.text import trim
from stormsieve.plans.telemetry.lines import explode_features, read_parsed_lines
from stormsieve.sources.tables import read_table


def build_name_lookup(dictionary: DataFrame) -> DataFrame:
    """Return the last `feature_name` for each `feature_number`, with the count `n_entries`.

    Both columns are trimmed first, and entries where either is null or empty are dropped.
    """
    number = F.col("feature_number")
    name = F.col("feature_name")
    return (
        dictionary.withColumns(
            {"feature_number": trim(number), "feature_name": trim(name)}
        )
        .filter((number != "") & (name != ""))
        .groupBy(number)
        .agg(
            F.max_by(name, "entry_no").alias("feature_name"),
            F.count("*").alias("n_entries"),
        )
    )


def normalize_dictionary(dictionary: DataFrame) -> DataFrame:
    """Return the name lookup, with `name_shared` flagging names used by multiple features."""
    lookup = build_name_lookup(dictionary)
    shared_flags = lookup.groupBy("feature_name").agg(
        (F.count("*") > 1).alias("name_shared")
    )
    return lookup.join(shared_flags, "feature_name").select(
        *lookup.columns, "name_shared"
    )


def with_feature_names(features: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add `feature_name` and `is_mapped`, falling back to `feature_index` for unmapped features."""
    lookup = build_name_lookup(dictionary).select(
        F.col("feature_number").alias("feature_index"), "feature_name"
    )
    return features.join(lookup, "feature_index", "left").select(
        "feature_index",
        F.coalesce("feature_name", "feature_index").alias("feature_name"),
        F.col("feature_name").isNotNull().alias("is_mapped"),
        *features.drop("feature_index").columns,
    )


def map_feature_names(spark: SparkSession, source: str) -> DataFrame:
    """Return the name and line count of each feature index found in the logs."""
    by_index = explode_features(read_parsed_lines(spark, source)).groupBy(
        "feature_index"
    )
    dictionary = read_table(spark, source, "feature_dictionary")
    return with_feature_names(by_index.agg(F.count("*").alias("n_lines")), dictionary)
