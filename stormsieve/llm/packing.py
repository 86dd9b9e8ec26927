"""Best-fit packing of documents into training sequences, splitting only oversized documents.

Spark computes a histogram of piece lengths. It has one row per length and `bin_plan` packs it
globally, so the result is as tight as on a single machine and independent of the partitioning.
The plan maps the n-th piece of each length to a sequence; Spark numbers the pieces and joins them
to the plan.
"""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormsieve.llm.arrays import sizes_to_offsets, concat_ranges, to_binary
from stormsieve.llm.bin_plan import Bins, plan_bins
from stormsieve.llm.columns import (
    ColumnValues,
    quoted,
    sanitize_text,
    with_computed_columns,
)
from stormsieve.llm.texts import Texts
from stormsieve.llm.tokenizer import ID_BYTES, encode, broadcast_tokenizer
from stormsieve.operators.joins import skew_join
from stormsieve.operators.sizing import find_large_groups, get_rows_per_task
from stormsieve.sources.scratch import stored
from stormsieve.sources.tables import create_literal_table

SEQUENCE_TOKENS = 2048
PLACEMENT_COLUMNS = ("sequence_id", "offset", "fixed")
MIN_SLICE_SIZE = 100
# Pieces may include their token ids, so slices are also capped by token count (16 MB of ids).
SLICE_TOKENS = 2**22
# Pieces of a given length numbered [first, stop) go to consecutive sequences, `copies` in each.
SLOTS_SCHEMA = """length long, first long, stop long, first_sequence long, copies long, first_offset long,
    fixed boolean"""


def split_into_pieces(
    docs: DataFrame, tokenizer: Path | str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it every `capacity` tokens.

    Returns one row per piece: `doc_id`, zero-based `piece`, `start` within the document, `length`,
    and `ids` as little-endian 32-bit integers. Null or empty text yields one piece containing only
    `eos_id`. Duplicate rows and null ids are processed normally. Other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def tokenize_and_split(column: pa.Array) -> ColumnValues:
        tokens = encode(tokenizer_broadcast.value, Texts.of(column)).closed_with(eos_id)
        n_pieces = -(-np.diff(tokens.offsets) // capacity)
        starts = np.repeat(tokens.offsets[:-1], n_pieces) + capacity * concat_ranges(
            0, n_pieces
        )
        ids = to_binary(tokens.ids, np.append(starts, len(tokens.ids)))
        return [pa.ListArray.from_arrays(sizes_to_offsets(n_pieces), ids)]

    encoded = with_computed_columns(
        docs, tokenize_and_split, "ids array<binary>", sanitize_text()
    )
    pieces = encoded.select("doc_id", F.posexplode("ids").alias("piece", "ids"))
    start = F.col("piece").cast("long") * capacity
    length = (F.octet_length("ids") / ID_BYTES).cast("long")
    return pieces.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add each piece's `sequence_id`, `offset` and `fixed` flag (placed by the dominance rule).

    Requires `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises
    ValueError. Sequences are numbered from 0 and filled without gaps. Pieces of equal length are
    assigned based on their ids, and each duplicate row gets its own position.
    """
    input_columns = [
        name for name in pieces.columns if name.lower() not in PLACEMENT_COLUMNS
    ]
    keys = F.xxhash64("doc_id", "piece").alias(
        "key"
    ), F.monotonically_increasing_id().alias("row")
    keyed = stored(
        pieces.select(
            "length", *keys, F.struct(*map(quoted, input_columns)).alias("original")
        )
    )
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in keyed.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}."
        )

    slots = create_literal_table(
        pieces.sparkSession, _slots(*plan_bins(histogram)), SLOTS_SCHEMA
    )
    index_in_slot = F.col("number") - F.col("first")
    return (
        _number_pieces_by_length(keyed, histogram)
        .join(F.broadcast(slots), "length")
        .filter((index_in_slot >= 0) & (F.col("number") < F.col("stop")))
        .select(
            "original.*",
            (
                F.col("first_sequence")
                + F.call_function("div", index_in_slot, "copies")
            ).alias("sequence_id"),
            (
                F.col("first_offset")
                + index_in_slot % F.col("copies") * F.col("length")
            ).alias("offset"),
            "fixed",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with ordered `doc_ids`, `lengths` and concatenated `ids`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def _number_pieces_by_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based `number` within each length, splitting frequent lengths into slices.

    Pieces are sliced by `key`. Hot keys with too many pieces for one task are salted with the
    materialised `row` id, which also breaks ties deterministically across task retries.
    """
    spark = pieces.sparkSession
    slice_key = F.col("key")
    if histogram.max() > get_rows_per_task(spark):
        hot_keys = stored(
            find_large_groups(pieces, ["length", "key"]).toDF("length", "key", "crowd")
        )
        pieces = skew_join(pieces, hot_keys, ["length", "key"], how="left")
        slice_key = F.when(F.col("crowd").isNull(), slice_key).otherwise(
            F.xxhash64("row")
        )
    rows_per_partition = histogram.sum() // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_slice = min(
        get_rows_per_task(spark), max(rows_per_partition, MIN_SLICE_SIZE)
    )
    slices = [
        (
            length,
            math.ceil(histogram[length] / min(rows_per_slice, SLICE_TOKENS / length)),
        )
        for length in np.flatnonzero(histogram).tolist()
    ]
    slices = create_literal_table(spark, slices, "length long, n_slices long")
    sliced = pieces.join(F.broadcast(slices), "length").withColumn(
        "slice", F.pmod(slice_key, "n_slices")
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    slice_offsets = (
        sliced.groupBy("length", "slice").count().withColumn("before", n_preceding)
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("key", "row")
    )
    number = F.col("before") + rank_in_slice - 1
    return sliced.join(slice_offsets, ["length", "slice"]).withColumn("number", number)


def _slots(fixed_bins: list[Bins], best_fit_bins: list[Bins]) -> list[tuple]:
    """Build `SLOTS_SCHEMA` rows. Each length has a few bin groups, regardless of corpus size."""
    slots, n_placed, n_sequences = [], Counter(), 0
    for index, bins in enumerate(fixed_bins + best_fit_bins):
        offset = 0
        for length, copies in bins.content:
            first = n_placed[length]
            n_placed[length] += bins.count * copies
            is_fixed = index < len(fixed_bins)
            slots.append(
                (length, first, n_placed[length], n_sequences, copies, offset, is_fixed)
            )
            offset += length * copies
        n_sequences += bins.count
    return slots
