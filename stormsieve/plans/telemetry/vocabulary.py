"""The ordered feature vocabulary of a dataset or model, used to vectorize records.

Observed feature indices are sorted as strings and assigned slots (vector positions) from 0. The
summary features occupy the last two slots. A `Vocabulary` is small enough to embed in a query plan,
while a `TableVocabulary` can be any size.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from stormsieve.errors import TooLargeError
from stormsieve.functions.sparse import (
    SUMMARY_FEATURES,
    entries,
    summary_features,
    make_map_lookup,
    to_vector,
)
from stormsieve.functions.sparse_batches import assemble_features
from stormsieve.operators.joins import skew_join
from stormsieve.operators.ordered import with_rank
from stormsieve.operators.sizing import (
    MAX_COLUMNS_SETTING,
    fits_broadcast,
    get_max_columns,
)
from stormsieve.plans.telemetry.dictionary import with_feature_names
from stormsieve.plans.telemetry.lines import explode_features
from stormsieve.sources.outputs import write_table
from stormsieve.sources.scratch import checkpoint_rows, stored
from stormsieve.sources.tables import create_literal_table

# Vocabularies up to this size use a lookup in the plan. Larger ones use an equivalent join.
MAX_IN_MEMORY_FEATURES = 100_000
FEATURES_TABLE = "features"
FEATURES_SCHEMA = "slot int, feature_index string, feature_name string"


def find_used_features(
    records: DataFrame, dictionary: DataFrame | None = None
) -> DataFrame:
    """Return each distinct `feature_index` in the records with its dictionary `feature_name`."""
    indices_df = records.select(F.explode("apis").alias("feature_index")).distinct()
    if dictionary is None:
        return indices_df.withColumn("feature_name", F.col("feature_index"))
    return with_feature_names(indices_df, dictionary).drop("is_mapped")


@dataclass(frozen=True)
class Vocabulary:
    """In-memory feature indices and names in slot order. Vectorizes records without a shuffle."""

    indices: tuple[str, ...]
    names: tuple[str, ...]

    @classmethod
    def discover(cls, records: DataFrame, dictionary: DataFrame | None = None) -> Self:
        """Build a vocabulary from the records, enforcing the column limit for wide tables."""
        max_columns = get_max_columns(records.sparkSession)
        vocabulary = cls.of(find_used_features(records, dictionary).limit(max_columns))
        if len(["id", "label"]) + vocabulary.n_inputs > max_columns:
            raise TooLargeError(
                f"A wide table would have over {max_columns:,} columns. Raise {MAX_COLUMNS_SETTING}."
            )
        return vocabulary

    @classmethod
    def of(cls, features: DataFrame, order: str = "feature_index") -> Self:
        """Collect feature indices and names into a vocabulary. The caller must check the size."""
        rows = sorted(features.select(order, "feature_index", "feature_name").collect())
        return cls(
            tuple(index for _, index, _ in rows), tuple(name for _, _, name in rows)
        )

    def save(self, spark: SparkSession, output_dir: str) -> None:
        """Write the `features` table."""
        write_table(self.table(spark), output_dir, FEATURES_TABLE)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return each input's `slot`, `feature_index` (null for summary features) and name."""
        width = len(self.indices)
        rows = [*zip(range(width), self.indices, self.names), *_footprint_slots(width)]
        return create_literal_table(spark, rows, FEATURES_SCHEMA).coalesce(1)

    @property
    def n_inputs(self) -> int:
        """The length of an input vector."""
        return len(self.indices) + len(SUMMARY_FEATURES)

    def headers(self, reserved: Sequence[str]) -> list[str]:
        """Return a unique column name per feature: its name, or `<name>#<index>` on collision.

        Names are compared case-insensitively, as in Spark. Line breaks become spaces, because a
        CSV file with a multiline header cannot be read in parallel.
        """
        newlines_to_spaces = str.maketrans("\r\n", "  ")
        names = [name.translate(newlines_to_spaces) for name in self.names]
        name_counts = Counter(name.lower() for name in [*names, *reserved, ""])
        headers = []
        for index, name in zip(self.indices, names):
            if name_counts[name.lower()] > 1:
                while name.lower() in name_counts:
                    name = f"{name}#{index.translate(newlines_to_spaces)}"
                name_counts[name.lower()] = 1
            headers.append(name)
        return headers

    def with_vectors(
        self, records: DataFrame, by_name: bool = False, batched: bool = False
    ) -> DataFrame:
        """Replace `apis` and `counts` with the summary features and a sparse `features` vector.

        Unknown APIs are ignored. With `by_name`, features that share a name get the same value.
        `batched` produces the same rows faster, but requires Python workers.
        """
        if batched:
            return _vectorize_in_batches(
                records, self._slots_by_api(by_name), len(self.indices)
            )
        return _assemble_vectors(self._align(records, by_name), len(self.indices))

    def widen(
        self,
        records: DataFrame,
        leading_cols: Sequence[str],
        trailing_cols: Sequence[str] = (),
        fill_zeros: bool = True,
    ) -> DataFrame:
        """Pivot to one column per feature, between `leading_cols` and `trailing_cols`.

        Both may include summary features. Missing features are 0 with `fill_zeros`, otherwise null.
        """
        width = len(self.indices)
        if fill_zeros:
            values = F.col("counts")
            expr_template = "_cells[{}]"
        else:
            # Vectors cannot hold nulls, so store each value's 1-based position in `counts`.
            values = F.transform("counts", lambda _, position: position + 1.0)
            expr_template = "get(counts, int(_cells[{}]) - 1)"
        return (
            self._align(records, by_name=False)
            .withColumn(
                "_cells", vector_to_array(to_vector(F.col("slots"), values, width))
            )
            .selectExpr(
                *leading_cols, *map(expr_template.format, range(width)), *trailing_cols
            )
            .toDF(
                *leading_cols,
                *self.headers([*leading_cols, *trailing_cols]),
                *trailing_cols,
            )
        )

    def _slots_by_api(self, by_name: bool) -> dict[str, list[int]]:
        slots_by_api = defaultdict(list)
        for slot, api in enumerate(self.names if by_name else self.indices):
            slots_by_api[api].append(slot)
        return slots_by_api

    def _align(self, records: DataFrame, by_name: bool) -> DataFrame:
        lookup_slots = make_map_lookup(self._slots_by_api(by_name), "array<int>")

        def to_slot_entries(api: Column, count: Column) -> Column:
            return F.transform(lookup_slots(api), lambda slot: _slot_entry(slot, count))

        slot_entries = F.flatten(
            F.array_compact(F.zip_with("apis", "counts", to_slot_entries))
        )
        return _sort_slot_entries(records.withColumn("_placed", slot_entries))


@dataclass(frozen=True)
class TableVocabulary:
    """A vocabulary of `width` features backed by the `slots` DataFrame. Vectorizes with a join."""

    slots: DataFrame
    width: int

    def save(self, spark: SparkSession, output_dir: str) -> None:
        """Write the `features` table."""
        write_table(self.table(spark), output_dir, FEATURES_TABLE)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return each input's `slot`, `feature_index` (null for summary features) and name."""
        return self.slots.union(
            create_literal_table(spark, _footprint_slots(self.width), FEATURES_SCHEMA)
        )

    @property
    def n_inputs(self) -> int:
        """The length of an input vector."""
        return self.width + len(SUMMARY_FEATURES)

    def with_vectors(
        self, records: DataFrame, by_name: bool = False, batched: bool = False
    ) -> DataFrame:
        """Like `Vocabulary.with_vectors`, but explodes, joins and regroups. Ignores `batched`."""
        keyed_df = stored(
            records.withColumn("_record", F.monotonically_increasing_id())
        )
        join_key = F.col("feature_name" if by_name else "feature_index").alias(
            "feature_index"
        )
        exploded_df = explode_features(keyed_df, "_record")
        slots_df = self.slots.select(join_key, "slot")
        slot_entries = F.collect_list(
            _slot_entry(F.col("slot"), F.col("feature_value"))
        ).alias("_placed")
        grouped_df = (
            skew_join(exploded_df, slots_df, ["feature_index"])
            .groupBy("_record")
            .agg(slot_entries)
        )
        joined_df = (
            keyed_df.drop("apis", "counts")
            .join(grouped_df, "_record", "left")
            .drop("_record")
        )
        aligned_df = _sort_slot_entries(
            joined_df.withColumn("_placed", F.coalesce("_placed", F.array()))
        )
        return stored(_assemble_vectors(aligned_df, self.width))


AnyVocabulary = Vocabulary | TableVocabulary


def build_vocabulary(
    records: DataFrame, dictionary: DataFrame | None = None
) -> AnyVocabulary:
    """Build a vocabulary from the records: in memory if it fits, otherwise table-backed."""
    features = checkpoint_rows(find_used_features(records, dictionary))
    if _fits_in_memory(features):
        return Vocabulary.of(features)
    ranked_df = with_rank(features, [], ["feature_index"], "rank")
    slots_df = stored(ranked_df.selectExpr("int(rank - 1) AS slot", *features.columns))
    return TableVocabulary(slots_df, slots_df.count())


def load_vocabulary(spark: SparkSession, input_dir: str) -> AnyVocabulary:
    """Load a vocabulary written by `save`."""
    slots_df = read_saved_features(spark, input_dir)
    if _fits_in_memory(slots_df):
        return Vocabulary.of(slots_df, order="slot")
    return TableVocabulary(slots_df, slots_df.count())


def read_saved_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the saved `features` table, excluding the summary features."""
    return (
        spark.read.schema(FEATURES_SCHEMA)
        .parquet(f"{input_dir}/{FEATURES_TABLE}")
        .dropna()
    )


def explode_vectors(vectors: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode vectors into `slot`, `slot_value` and `n_slots`, dropping zero-valued raw features."""
    vector = F.col("_vector")
    slot_entries = F.inline(entries(vector["indices"], vector["values"])).alias(
        "slot", "slot_value"
    )
    is_summary_feature = F.col("slot") >= F.col("n_slots") - len(SUMMARY_FEATURES)
    return (
        vectors.withColumn("_vector", F.unwrap_udt("features"))
        .select(*passthrough_cols, slot_entries, vector["size"].alias("n_slots"))
        .filter((F.col("slot_value") != 0) | is_summary_feature)
    )


def _fits_in_memory(features: DataFrame) -> bool:
    return features.count() <= MAX_IN_MEMORY_FEATURES and fits_broadcast(features)


def _footprint_slots(width: int) -> list[tuple[int, None, str]]:
    return [
        (slot, None, name) for slot, name in enumerate(SUMMARY_FEATURES, start=width)
    ]


def _slot_entry(slot: Column, count: Column) -> Column:
    return F.struct(slot.alias("slot"), count.alias("count"))


def _sort_slot_entries(records: DataFrame) -> DataFrame:
    """Sort `_placed` by slot, split it into `slots` and `counts`, and add the summary features."""
    return (
        records.withColumn("_placed", F.sort_array("_placed"))
        .withColumns({"slots": F.col("_placed.slot"), "counts": F.col("_placed.count")})
        .drop("apis", "_placed")
        .withColumns(summary_features(F.col("counts")))
    )


def _assemble_vectors(aligned_df: DataFrame, width: int) -> DataFrame:
    n_inputs = width + len(SUMMARY_FEATURES)
    slots = F.concat("slots", F.lit(list(range(width, n_inputs))))
    values = F.concat("counts", F.array(*SUMMARY_FEATURES))
    vectors = aligned_df.withColumn("features", to_vector(slots, values, n_inputs))
    return vectors.drop("slots", "counts")


def _vectorize_in_batches(
    records: DataFrame, slots_by_api: dict[str, list[int]], width: int
) -> DataFrame:
    known_apis = pa.array(list(slots_by_api), pa.string())
    api_slots = pa.array(list(slots_by_api.values()), pa.list_(pa.int32()))

    def vectorize_batch(apis: pa.Array, counts: pa.Array) -> pa.Array:
        return assemble_features(apis, counts, known_apis, api_slots, width)

    fields = map(
        StructField,
        (*SUMMARY_FEATURES, "features"),
        (DoubleType(), LongType(), VectorUDT()),
    )
    inputs = F.arrow_udf(vectorize_batch, StructType(list(fields)))("apis", "counts")
    vectorized_df = records.withColumn("_inputs", inputs).select("*", "_inputs.*")
    return vectorized_df.drop("apis", "counts", "_inputs")
