"""Subword segmentation lattices, marginalised with the forward algorithm.

Implements the unigram model of Kudo, "Subword Regularization" (2018): a segmentation's probability
is the product of its piece probabilities, and a word's is the sum over its segmentations.
"""

import base64
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd

from stormsieve.llm.arrays import sizes_to_offsets, owners, run_starts


class PieceTrie:
    """A trie over a fixed byte-piece vocabulary. Includes all single bytes to cover any word."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        nodes: dict[int, int] = {}
        node_to_piece = {}
        for piece_id, piece in enumerate(self.pieces):
            node = -1
            for byte in piece:
                node = nodes.setdefault(256 * node + byte, len(nodes))
            node_to_piece[node] = piece_id
        self._edges = pd.Index(np.fromiter(nodes, np.int64))
        self._piece_at = np.array(
            [node_to_piece.get(node, -1) for node in range(len(nodes))]
        )

    @classmethod
    def from_ranks(cls, path: Path | str) -> "PieceTrie":
        """Load a tiktoken rank file, which has one base64-encoded piece and its rank per line."""
        lines = Path(path).read_bytes().splitlines()
        return cls(
            [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def occurrences(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and piece ID of each match in `data` with `end <= limits[start]`."""
        starts = ends = np.arange(len(data))
        nodes, matches = np.full(len(data), -1), []
        while len(starts):
            nodes = self._edges.get_indexer(256 * nodes + data[ends])
            starts = starts[nodes >= 0]
            ends = ends[nodes >= 0] + 1
            nodes = nodes[nodes >= 0]
            pieces = self._piece_at[nodes]
            matches.append(
                (starts[pieces >= 0], ends[pieces >= 0], pieces[pieces >= 0])
            )
            can_extend = ends < limits[starts]
            starts = starts[can_extend]
            ends = ends[can_extend]
            nodes = nodes[can_extend]
        return [np.concatenate(column) for column in zip(*matches)]


class Lattice:
    """A lattice over non-empty words, with a node per byte boundary and an edge per piece match."""

    def __init__(self, trie: PieceTrie, words: Sequence[bytes]) -> None:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        offsets = sizes_to_offsets(sizes)
        byte_to_word = owners(sizes)
        data = np.frombuffer(b"".join(words), np.uint8)
        starts, ends, self._pieces = trie.occurrences(data, offsets[1:][byte_to_word])
        self._words = byte_to_word[starts]
        # A word of n bytes has n + 1 nodes.
        self._sources, self._targets = starts + self._words, ends + self._words
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = self._first + sizes

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return a row of log likelihoods per word, given a row of log probabilities per piece."""
        return self._forward(log_probabilities)[self._last]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts, weighted per word, with the forward-backward algorithm."""
        forward = self._forward(log_probabilities)
        steps = self._last[self._words] - self._sources
        backward = self._sweep(log_probabilities, self._targets, self._sources, steps)
        edge_scores = (
            forward[self._sources]
            + log_probabilities[self._pieces]
            + backward[self._targets]
        )
        posteriors = np.exp(edge_scores - forward[self._last][self._words])
        return np.bincount(
            self._pieces, posteriors * weights[self._words], len(log_probabilities)
        )

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        steps = self._targets - self._first[self._words]
        return self._sweep(log_probabilities, self._sources, self._targets, steps)

    def _sweep(
        self,
        log_probabilities: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        """Log-sum-exp the path scores at each node, vectorised across words, one byte per step."""
        n_nodes = self._last[-1] + 1
        order = np.argsort(steps * n_nodes + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        pieces = self._pieces[order]
        bounds = np.append(run_starts(targets), len(targets))
        scores = np.zeros((n_nodes, *log_probabilities.shape[1:]))
        for start, stop in pairwise(
            [*run_starts(steps[order[bounds[:-1]]]), len(bounds) - 1]
        ):
            offsets = bounds[start:stop]
            edges = slice(bounds[start], bounds[stop])
            path_scores = scores.take(sources[edges], 0) + log_probabilities.take(
                pieces[edges], 0
            )
            scores[targets[offsets]] = np.logaddexp.reduceat(
                path_scores, offsets - edges.start
            )
        return scores
