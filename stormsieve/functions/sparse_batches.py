"""Vectorized operations on Arrow batches of sparse records.

Spark evaluates array lambdas one element at a time, which is several times slower. Training and
scoring already start Python workers, so they use the `batched` implementation.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql.pandas.types import to_arrow_type

from stormsieve.functions.sparse import SUMMARY_FEATURES
from stormsieve.functions.text import WHITESPACE

NUMBER_PATTERN = (
    r"[\t\r\n]*(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|[nN][aA][nN])[\t\r\n]*"
)
LINE_PATTERN = rf"^{NUMBER_PATTERN}(?: [^ :]*(?::{NUMBER_PATTERN}(?::[^ ]*)?)?)*$"
VECTOR_ARROW_TYPE = to_arrow_type(VectorUDT())


def parse_batch(batch: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Drop malformed lines and replace `raw_line` with the parsed `label`, `apis` and `counts`."""
    lines = pc.ascii_trim(batch["raw_line"], WHITESPACE).fill_null("nan")
    is_valid = pc.match_substring_regex(lines, LINE_PATTERN)
    batch, tokens = batch.filter(is_valid), pc.split_pattern(
        lines.filter(is_valid), " "
    )
    risk_scores = _parse_numbers(pc.list_element(tokens, 0))
    parts = pc.split_pattern(tokens.flatten(), ":", max_splits=2)
    is_pair = pc.list_value_length(parts).to_numpy() > 1
    rows = _parent_row_indices(tokens)[is_pair]
    starts = parts.offsets.to_numpy()[:-1][is_pair]
    keys = parts.values.take(starts)
    values = _parse_numbers(parts.values.take(starts + 1))
    in_range = ~np.isinf(risk_scores)
    in_range[rows[np.isinf(values)]] = False

    last_indices = _last_index_per_key(rows, keys)
    last_indices = last_indices[~np.isnan(values[last_indices])]
    offsets = _offsets(rows[last_indices], len(batch))
    is_null = batch["raw_line"].is_null()
    columns = {name: batch[name] for name in batch.schema.names if name != "raw_line"}
    columns["label"] = (risk_scores >= threshold).astype(np.int32)
    columns["apis"] = pa.ListArray.from_arrays(
        offsets, keys.take(last_indices), mask=is_null
    )
    # Adding 0 normalizes -0 to 0, so equal values have the same string form and hash.
    columns["counts"] = pa.ListArray.from_arrays(
        offsets, values[last_indices] + 0.0, mask=is_null
    )
    return pa.RecordBatch.from_pydict(columns).filter(in_range)


def parse_calls(calls: pa.Array) -> pa.Array:
    """Parse call lists into `apis` and `counts`, keeping the last finite count per trimmed name."""
    entries = calls.flatten()
    names, counts = (
        pc.struct_field(entries, field) for field in ("feature_name", "call_count")
    )
    keys = pc.ascii_trim(names, WHITESPACE).fill_null("")
    values = counts.to_numpy(zero_copy_only=False)
    ignored = pc.is_in(keys, pa.array(["", *SUMMARY_FEATURES])).to_numpy(
        zero_copy_only=False
    )
    valid = np.isfinite(values) & ~ignored
    rows, keys, values = (
        _parent_row_indices(calls)[valid],
        keys.filter(valid),
        values[valid],
    )
    last_indices = _last_index_per_key(rows, keys)
    offsets = _offsets(rows[last_indices], len(calls))
    fields = [
        pa.ListArray.from_arrays(offsets, arr)
        for arr in (keys.take(last_indices), values[last_indices])
    ]
    return pa.StructArray.from_arrays(fields, ["apis", "counts"])


def assemble_features(
    apis: pa.Array,
    counts: pa.Array,
    vocab: pa.Array,
    feature_indices: pa.Array,
    n_features: int,
) -> pa.Array:
    """Return the summary features and a sparse `features` vector for each record.

    The vector contains the `n_features` raw features followed by the two summary features.
    """
    n_rows = len(apis)
    matches = feature_indices.take(pc.index_in(apis.flatten(), vocab))
    entry_indices = _parent_row_indices(matches)
    rows = _parent_row_indices(apis)[entry_indices]
    indices = matches.flatten().to_numpy()
    # Sum in feature index order, because floating-point rounding depends on the order.
    order = np.argsort(rows * n_features + indices, kind="stable")
    indices = indices[order]
    values = counts.flatten().to_numpy()[entry_indices[order]]
    totals = np.bincount(rows, values, n_rows).astype(float)
    n_used = np.bincount(rows[values > 0], minlength=n_rows)
    features = _build_sparse_vectors(
        np.concatenate([rows, np.tile(np.arange(n_rows), 2)]),
        np.concatenate([indices, np.repeat([n_features, n_features + 1], n_rows)]),
        np.concatenate([values, totals, n_used]),
        (n_rows, n_features + 2),
    )
    return pa.StructArray.from_arrays(
        [totals, n_used, features], [*SUMMARY_FEATURES, "features"]
    )


def parse_cells(
    lines: pa.Array, index_map: np.ndarray, dense_columns: list[int]
) -> tuple[list[np.ndarray], pa.Array]:
    """Parse numeric CSV lines into arrays for `dense_columns` and one sparse vector per line.

    `index_map` gives the vector index of each CSV column, or -1 to exclude it from the vector.
    """
    cells = pc.split_pattern(lines, ",")
    if (pc.list_value_length(cells).to_numpy() != len(index_map)).any():
        raise ValueError(
            f"A CSV line does not have the {len(index_map)} cells of its header."
        )
    flat_cells = cells.flatten()
    positions = np.flatnonzero(
        pc.not_equal(flat_cells, "0.0").to_numpy(zero_copy_only=False)
    )
    values = _parse_numbers(pc.ascii_trim(flat_cells.take(positions), '"'))
    if np.isnan(values).any():
        raise ValueError("A CSV cell is NaN, but every cell must be a number.")
    rows, columns = np.divmod(positions, len(index_map))
    column_masks = [columns == column for column in dense_columns]
    dense_arrays = [
        np.bincount(rows[m], values[m], len(lines)).astype(float) for m in column_masks
    ]
    mask = (values != 0) & (index_map[columns] >= 0)
    shape = (len(lines), index_map.max() + 1)
    return dense_arrays, _build_sparse_vectors(
        rows[mask], index_map[columns[mask]], values[mask], shape
    )


def _parse_numbers(strings: pa.Array) -> np.ndarray:
    return pc.ascii_trim(strings, WHITESPACE).cast(pa.float64()).to_numpy()


def _parent_row_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0))


def _offsets(rows: np.ndarray, n_rows: int) -> np.ndarray:
    return np.append(0, np.cumsum(np.bincount(rows, minlength=n_rows))).astype(np.int32)


def _last_index_per_key(rows: np.ndarray, keys: pa.Array) -> np.ndarray:
    """Return the index of the last entry for each (row, key) pair, ordered by row and then key."""
    encoded_keys = keys.dictionary_encode()
    ranks = np.argsort(pc.sort_indices(encoded_keys.dictionary).to_numpy())
    composite_keys = rows * len(ranks) + ranks[encoded_keys.indices.to_numpy()]
    order = np.argsort(composite_keys, kind="stable")
    return order[np.diff(composite_keys[order], append=-1) != 0]


def _build_sparse_vectors(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> pa.Array:
    """Build one sparse ML vector per matrix row from coordinate (COO) entries in any order."""
    n_rows, n_cols = shape
    order = np.argsort(rows * n_cols + columns, kind="stable")
    offsets = _offsets(rows, n_rows)
    fields = [
        np.zeros(n_rows, np.int8),
        np.full(n_rows, n_cols, np.int32),
        pa.ListArray.from_arrays(
            offsets, columns[order].astype(np.int32), VECTOR_ARROW_TYPE["indices"].type
        ),
        pa.ListArray.from_arrays(
            offsets, values[order], VECTOR_ARROW_TYPE["values"].type
        ),
    ]
    return pa.StructArray.from_arrays(fields, fields=list(VECTOR_ARROW_TYPE))


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
