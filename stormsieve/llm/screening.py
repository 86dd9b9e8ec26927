"""Prefilter a corpus to the excerpts that may overlap a large benchmark.

The window hashes of the benchmark items populate a size-bounded, blocked Bloom filter, with all
bits of a window in one 64-bit cell. The filter has no false negatives. False positives increase as
it fills up, which costs time downstream but does not change the results.
"""

from collections.abc import Collection, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormsieve.llm.arrays import sizes_to_offsets, concat_ranges
from stormsieve.llm.columns import ColumnValues, with_computed_columns
from stormsieve.llm.lexicon import GOLDEN_RATIO, key_hashes, mix64, span_bytes
from stormsieve.llm.texts import Texts, Words

SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# The filter is broadcast, so cap it at 64 MB.
MOST_CELLS = 2**23
CELLS_PER_WINDOW = 2
# The low hash bits, six at a time, select bits within a cell. The high bits select the cell.
BIT_SHIFTS = range(0, 36, 6)
EXCERPTS_SCHEMA = (
    "excerpts array<struct<first_word: long, text: string, hashes: array<long>>>"
)


def normalised_words(texts: Texts) -> Words:
    """Lowercase A-Z and split into runs of ASCII alphanumerics and non-ASCII characters."""
    return texts.lowered().words(SEPARATORS)


def hash_item_windows(items: DataFrame, window_size: int) -> DataFrame:
    """Return the `width` and `hash` of each distinct item window, per `shard`."""

    def hash_windows(column: pa.Array) -> ColumnValues:
        words = normalised_words(Texts.of(column))
        widths = np.minimum(words.per_text, window_size)
        n_windows = words.per_text - widths + (widths > 0)
        starts = concat_ranges(words.offsets[:-1], n_windows)
        window_hashes = np.zeros(len(starts), np.int64)
        for width, hashes in _iter_window_hashes(words, set(widths.tolist())):
            width_mask = np.repeat(widths == width, n_windows)
            window_hashes[width_mask] = hashes[starts[width_mask]]
        return [
            widths,
            pa.ListArray.from_arrays(sizes_to_offsets(n_windows), window_hashes),
        ]

    hashed = with_computed_columns(
        items, hash_windows, "width long, hashes array<long>", F.col("text")
    )
    return hashed.select("shard", "width", F.explode("hashes").alias("hash")).distinct()


def find_candidate_excerpts(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Probe each `text` against a Bloom filter of `windows`, merging overlapping hits into excerpts.

    Each row has the text's `digest` and the excerpt's `first_word`, `text` and window `hashes`.
    """
    widths = {width for (width,) in windows.select("width").distinct().collect()}
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(windows)
    )

    def extract_excerpts(column: pa.Array) -> ColumnValues:
        words = normalised_words(Texts.of(column))
        hits = [np.zeros((3, 0), np.int64)]
        for width, hashes in _iter_window_hashes(words, widths):
            starts = concat_ranges(
                words.offsets[:-1], np.maximum(words.per_text - width + 1, 0)
            )
            starts = starts[_in_bloom_filter(hashes[starts], bloom_broadcast.value)]
            hits.append(np.stack([starts, starts + width, hashes[starts]]))
        hits = np.hstack(hits)
        return [_build_excerpts(words, *hits.take(np.argsort(hits[0]), axis=1))]

    screened = with_computed_columns(
        texts, extract_excerpts, EXCERPTS_SCHEMA, F.col("text")
    )
    return screened.select("digest", F.inline("excerpts"))


def _iter_window_hashes(
    words: Words, widths: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the rolling hash of the window starting at every word in the batch."""
    hashes = key_hashes(words.keys())
    rolling = np.zeros_like(hashes)
    for width in range(1, max(widths, default=0) + 1):
        rolling = rolling * GOLDEN_RATIO + np.roll(hashes, 1 - width)
        if width in widths:
            yield width, mix64(rolling).view(np.int64)


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    cells = np.zeros(min(CELLS_PER_WINDOW * windows.count() + 1, MOST_CELLS), np.int64)
    cell_index = F.pmod(F.shiftright("hash", BIT_SHIFTS.stop), F.lit(len(cells)))
    bits = (
        F.expr(f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))")
        for shift in BIT_SHIFTS
    )
    indices, values = (
        windows.groupBy(cell_index)
        .agg(F.bit_or(reduce(Column.bitwiseOR, bits)))
        .toArrow()
    )
    cells[indices.to_numpy()] = values.to_numpy()
    return cells


def _in_bloom_filter(hashes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    bits = reduce(np.bitwise_or, (1 << (hashes >> shift & 63) for shift in BIT_SHIFTS))
    return cells[(hashes >> BIT_SHIFTS.stop) % len(cells)] & bits == bits


def _build_excerpts(
    words: Words, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
) -> pa.Array:
    """Merge overlapping windows, which must be sorted by start, into an `EXCERPTS_SCHEMA` column."""
    max_ends = np.append(0, np.maximum.accumulate(ends))
    bounds = np.append(np.flatnonzero(starts >= max_ends[:-1]), len(starts))
    starts = starts[bounds[:-1]]
    ends = max_ends[bounds[1:]]
    offsets = np.searchsorted(starts, words.offsets)
    fields = {
        "first_word": starts - np.repeat(words.offsets[:-1], np.diff(offsets)),
        "text": pa.array(
            span_bytes(words.raw, words.starts[starts], words.ends[ends - 1]), "utf8"
        ),
        "hashes": pa.ListArray.from_arrays(bounds, hashes),
    }
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())
