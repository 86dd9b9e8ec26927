"""Per-feature contributions to a boosted model's log-odds, based on each row's decision paths.

A leaf's value is what it adds to the log-odds of label 1. An internal node's value is the mean leaf
value of the training rows that reach it. Each split attributes the change in value to its feature,
so the root values and all contributions sum to the row's log-odds.
"""

import sys
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_ROWS = 512
EXPLANATION_TYPE = """struct<
    reasons: array<struct<slot: int, slot_value: double, contribution: double>>,
    other_contribution: double>"""


@dataclass(frozen=True)
class Explainer:
    """A tree ensemble flattened into node arrays. Leaves point to themselves to end traversal.

    `slots` lists the feature indices that can appear in the top `k` reasons: those used in a split,
    plus the `k` lowest as padding when fewer features contribute. `columns` maps each node to the
    position of its split feature in `slots`.
    """

    k: int
    slots: np.ndarray
    roots: np.ndarray
    columns: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, nodes_df: DataFrame, k: int) -> Self:
        """Build an explainer from `boosting.saved_nodes`, whose size the model settings limit."""
        nodes = nodes_df.toArrow().to_pandas().sort_values(["tree_no", "node_no"])
        node_ids = np.arange(len(nodes))
        is_internal = nodes["slot"].notna().to_numpy()
        roots = node_ids - nodes["node_no"].to_numpy()
        child_ids = roots[:, None] + nodes[["left", "right"]].to_numpy()
        children = np.where(is_internal[:, None], child_ids, node_ids[:, None])
        values = nodes["log_odds"].to_numpy(copy=True)
        row_counts = nodes["n_rows"].to_numpy()
        # Children are numbered after their parents, so reverse order is bottom-up.
        for node in node_ids[is_internal][::-1]:
            values[node] = np.average(
                values[children[node]], weights=row_counts[children[node]]
            )
        features = nodes["slot"].fillna(0).to_numpy(np.int32)
        slots = np.union1d(features, np.arange(k, dtype=np.int32))
        columns = np.searchsorted(slots, features)
        thresholds = nodes["threshold"].to_numpy(float)
        return cls(k, slots, np.unique(roots), columns, thresholds, children, values)

    @property
    def base_value(self) -> float:
        """The mean log-odds of the training rows."""
        return float(self.values[self.roots].sum())

    def explain(self, vector: Column) -> Column:
        """Return the top `k` `reasons` and the `other_contribution` for a sparse feature vector.

        Reasons are sorted by descending absolute contribution, then by slot.
        """

        def explain_in_batches(slots: pa.Array, values: pa.Array) -> pa.Array:
            batches = (
                slice(i, i + BATCH_ROWS) for i in range(0, len(slots), BATCH_ROWS)
            )
            return pa.concat_arrays(
                [self._explained(slots[b], values[b]) for b in batches]
            )

        vec = F.unwrap_udt(vector)
        return F.arrow_udf(explain_in_batches, EXPLANATION_TYPE)(
            vec["indices"], vec["values"]
        )

    def _explained(self, slots: pa.Array, values: pa.Array) -> pa.Array:
        row_indices = np.repeat(np.arange(len(slots)), pc.list_value_length(slots))
        flat_slots = slots.flatten().to_numpy()
        is_candidate = np.isin(flat_slots, self.slots)
        features = np.zeros((len(slots), len(self.slots)))
        col_indices = np.searchsorted(self.slots, flat_slots[is_candidate])
        features[row_indices[is_candidate], col_indices] = values.flatten().to_numpy()[
            is_candidate
        ]

        contributions = self._credits(features)
        order = np.argsort(-np.abs(contributions), axis=1, kind="stable")
        ranked = np.take_along_axis(contributions, order, 1)
        top_k = order[:, : self.k]
        fields = (
            self.slots[top_k],
            np.take_along_axis(features, top_k, 1),
            ranked[:, : self.k],
        )
        field_names = ["slot", "slot_value", "contribution"]
        reasons = pa.StructArray.from_arrays(
            [field.ravel() for field in fields], field_names
        )
        row_reasons = pa.ListArray.from_arrays(
            self.k * np.arange(len(slots) + 1), reasons
        )
        others = ranked[:, self.k :].sum(axis=1)
        return pa.StructArray.from_arrays(
            [row_reasons, others], ["reasons", "other_contribution"]
        )

    def _credits(self, features: np.ndarray) -> np.ndarray:
        """Compute contributions by traversing all trees for all rows, one level at a time."""
        nodes = np.tile(self.roots, (len(features), 1))
        row_offsets = features.shape[1] * np.arange(len(features))[:, None]
        contributions = np.zeros(features.size)
        while True:
            idx = row_offsets + self.columns[nodes]
            child = self.children[
                nodes, (features.take(idx) > self.thresholds[nodes]).astype(int)
            ]
            if np.array_equal(child, nodes):
                return contributions.reshape(features.shape)
            deltas = self.values[child] - self.values[nodes]
            contributions += np.bincount(idx.ravel(), deltas.ravel(), features.size)
            nodes = child


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
