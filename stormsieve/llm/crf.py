"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

A label sequence scores `features @ weights` for each element with label 1, and `transitions[a, b]`
for each transition from label a to label b.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

TRAINING_STEPS = 200
LEARNING_RATE = 0.1
PENALTY = 1e-3

# The per-element features and labels of one chain.
Chain = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: feature weights, a bias for label 1, and transition weights."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def neutral(cls, n_features: int) -> "ChainModel":
        """Return a model with all-zero parameters, which predicts label 1 for every element."""
        return cls(np.zeros(n_features), 0.0, np.zeros((2, 2)))

    @classmethod
    def fit(cls, chains: Sequence[Chain]) -> "ChainModel":
        """Fit to non-empty chains by maximising the L2-regularised log-likelihood with Adam."""
        features = np.concatenate([features for features, _ in chains])
        labels = np.concatenate([labels for _, labels in chains]).astype(int)
        positions = np.concatenate([np.arange(len(labels)) for _, labels in chains])
        rows_by_position = [
            np.flatnonzero(positions == pos) for pos in range(1, positions.max() + 1)
        ]
        non_initial = np.flatnonzero(positions)
        observed_transitions = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        )
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 0.05)
        inputs = np.column_stack([(features - mean) / std, np.ones(len(features))])

        params, momentum, variance = np.zeros((3, inputs.shape[1] + 4))
        for step in range(1, TRAINING_STEPS + 1):
            marginals, expected_transitions = compute_expectations(
                inputs @ params[:-4], params[-4:].reshape(2, 2), rows_by_position
            )
            grad = np.append(
                (labels - marginals) @ inputs,
                observed_transitions - expected_transitions.ravel(),
            ) / len(labels)
            grad -= PENALTY * params
            momentum = 0.9 * momentum + 0.1 * grad
            variance = 0.99 * variance + 0.01 * grad**2
            scale = np.sqrt(variance / (1 - 0.99**step)) + 1e-8
            params += LEARNING_RATE * momentum / (1 - 0.9**step) / scale
        weights = params[:-5] / std
        return cls(
            weights, float(params[-5] - weights @ mean), params[-4:].reshape(2, 2)
        )

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi labels of each chain delimited by `offsets`. Ties go to label 1."""
        scores = (features @ self.weights + self.bias).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        labels = [False] * len(scores)
        for start, stop in pairwise(offsets.tolist()):
            # Only the score margin of the best path ending in 1 over the best ending in 0 matters.
            margins = scores[start:stop]
            for pos in range(1, len(margins)):
                margin = margins[pos - 1]
                margins[pos] += max(margin + trans_11, trans_01) - max(
                    margin + trans_10, trans_00
                )
            threshold = 0.0
            for pos in reversed(range(len(margins))):
                labels[start + pos] = margins[pos] >= threshold
                threshold = (
                    trans_01 - trans_11 if labels[start + pos] else trans_00 - trans_10
                )
        return np.array(labels, bool)


def compute_expectations(
    scores: np.ndarray, transitions: np.ndarray, rows_by_position: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute label 1 marginals and expected transition counts using forward-backward.

    The chains are concatenated. `rows_by_position` lists the row indices of their second elements,
    their third elements, and so on.
    """
    probs = 0.5 + 0.5 * np.tanh(np.clip(scores, -30, 30) / 2)
    emissions = np.stack([1 - probs, probs])
    edge_potentials = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for rows in rows_by_position:
        forward[:, rows] = _normalise_columns(
            edge_potentials.T @ forward[:, rows - 1] * emissions[:, rows]
        )
    expected_transitions = np.zeros((2, 2))
    for rows in reversed(rows_by_position):
        prev_forward = forward[:, rows - 1]
        weighted_backward = emissions[:, rows] * backward[:, rows]
        prev_backward = edge_potentials @ weighted_backward
        expected_transitions += edge_potentials * (
            prev_forward
            / (prev_forward * prev_backward).sum(axis=0)
            @ weighted_backward.T
        )
        backward[:, rows - 1] = _normalise_columns(prev_backward)
    return _normalise_columns(forward * backward)[1], expected_transitions


def _normalise_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=0)
