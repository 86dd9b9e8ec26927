"""Expressions for sparse records, stored as parallel arrays of sorted keys and their values.

Lambdas in this module avoid referencing outer columns. Catalyst may inline such a column into the
lambda, causing it to be recomputed for every element.
"""

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Summary features passed to the classifier in addition to the raw features.
SUMMARY_FEATURES = ("total_api_calls", "unique_apis_used")


def total_api_calls(values: Column) -> Column:
    """Sum a record's values, returning 0 for an empty record."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def unique_apis_used(values: Column) -> Column:
    """Count the positive values in a record."""
    return F.size(F.filter(values, lambda value: value > 0)).cast("long")


def summary_features(values: Column) -> dict[str, Column]:
    """Return both summary feature expressions, keyed by name."""
    return dict(
        zip(SUMMARY_FEATURES, (total_api_calls(values), unique_apis_used(values)))
    )


def entries(keys: Column, values: Column) -> Column:
    """Zip a record into an array of structs with `key` and `value` fields."""
    return F.arrays_zip(keys.alias("key"), values.alias("value"))


def deduplicate_entries(keys: Column, values: Column) -> Column:
    """Return the last entry per key, sorted by key. Records with unique keys are only sorted."""

    def keep_last_per_key(sorted_entries: Column) -> Column:
        next_keys = F.slice(sorted_entries["key"], 2, F.size(sorted_entries))
        return F.array_compact(F.zip_with(sorted_entries, next_keys, null_if_duplicate))

    def null_if_duplicate(entry: Column, next_key: Column) -> Column:
        pair = F.struct(entry["key"].alias("key"), entry["value"].alias("value"))
        return F.when(~entry["key"].eqNullSafe(next_key), pair)

    positions = F.sequence(F.lit(1), F.size(keys)).alias("place")
    sorted_entries = F.sort_array(
        F.arrays_zip(keys.alias("key"), positions, values.alias("value"))
    )
    # Wrap in a single-element array so Spark sorts once instead of once per reference.
    deduplicated = F.transform(F.array(sorted_entries), keep_last_per_key)[0]
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, deduplicated).otherwise(
        F.sort_array(entries(keys, values))
    )


def fingerprint(keys: Column, values: Column) -> Column:
    """Hash a record with SHA-256 so comparisons shuffle only 32 bytes, regardless of its size.

    Keys contain no spaces or colons, so distinct records never serialize to the same string.
    """
    serialized = F.concat(F.array_join(keys, " "), F.lit(":"), values.cast("string"))
    return F.unhex(F.sha2(serialized, 256))


def make_map_lookup(
    mapping: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a lookup function for a small constant mapping. Missing keys return null.

    Unlike a join, the lookup can be used inside a lambda. Spark map lookups are linear scans, so
    the mapping is split into hash buckets of about one key each.
    """
    buckets = [{} for _ in range(max(len(mapping), 1))]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    buckets_col = F.from_json(
        F.lit(json.dumps(buckets)), f"array<map<string,{value_type}>>"
    )

    def lookup(key: Column) -> Column:
        bucket_index = (F.crc32(key.cast("binary")) % len(buckets)).cast("int")
        return F.try_element_at(F.get(buckets_col, bucket_index), key)

    return lookup


def to_vector(indices: Column, values: Column, size: int) -> Column:
    """Build a sparse ML vector from ascending indices and their values.

    Spark has no built-in function for this, but its JSON parser can build one within the JVM.
    """
    vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(vector.alias("vector"))), schema)["vector"]
