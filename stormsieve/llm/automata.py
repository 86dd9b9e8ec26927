"""Probabilistic automata of string formats, inferred from examples by state merging (ALERGIA).

Based on Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a State Merging
Method" (1994). The examples form a prefix tree. Starting from the root, a state is merged into an
earlier one if Hoeffding's bound cannot distinguish the two states or any pair of their successors.

Random keys share no literal prefixes, so all letters and digits follow one edge, and each
punctuation character has its own. States still count the exact characters they emit, which lets the
model learn a fixed prefix, an alphabet, separators and a length.
"""

import math
import string
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np

PUNCTUATION = "+/_.=-"
END = 0
# Observing one character of a class in a state gives the whole class nonzero probability there.
CHAR_CLASSES = (
    chr(END),
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    *PUNCTUATION,
)
CLASS_MEMBERSHIP = np.array(
    [[chr(code) in members for code in range(128)] for members in CHAR_CLASSES], float
)
LETTER_EDGE = ord("a")
BYTE_TO_EDGE = bytes(
    code if chr(code) in PUNCTUATION else LETTER_EDGE for code in range(256)
)
ALPHABET = "".join(CHAR_CLASSES[1:]).encode()
SIGNIFICANCE = 0.01
# A long random token is likely to take a transition not seen in any example. Once a string has
# matched a format for this many characters, such a transition gets probability one in a million.
STRICT_LENGTH = 64
UNSEEN_BITS = -20.0
# One-hot count vectors, indexed by character code.
ONE_HOT_COUNTS = list(np.eye(128, dtype=np.int32))


@dataclass(frozen=True)
class Automaton:
    """Per-state log2 probabilities of each character or `END`, and edges. Starts in state 0."""

    bits: list[list[float]]
    edges: list[dict[int, int]]

    @classmethod
    def infer(
        cls, examples: Iterable[bytes], significance: float = SIGNIFICANCE
    ) -> "Automaton":
        """Learn from one or more strings over `ALPHABET`. Lower significance merges more states."""
        tolerance = math.sqrt(math.log(2 / significance) / 2)
        states = [_build_prefix_tree(examples)]
        state_ids = {states[0]: 0}
        # Cache each subtree's known mismatch path against each retained state. Successors inherit
        # these until the next merge; otherwise the cost would be cubic in the example length.
        mismatch_cache: dict[_Node, dict[_Node, bytes]] = {}
        while frontier := [
            (state, edge)
            for state in states
            for edge in sorted(state.edges)
            if state.edges[edge] not in state_ids
        ]:
            parent, edge = max(
                frontier, key=lambda pair: pair[0].edges[pair[1]].counts.sum()
            )
            mismatch_paths = mismatch_cache.pop(parent.edges[edge], {})
            child = parent.successor(edge)
            if merge_target := _find_compatible_state(
                states, child, tolerance, mismatch_paths
            ):
                parent.edges[edge] = merge_target
                _merge_subtree(merge_target, child)
                mismatch_cache.clear()
            else:
                state_ids[child] = len(states)
                states.append(child)
                for state, path in mismatch_paths.items():
                    if path:
                        mismatch_cache.setdefault(child.edges[path[0]], {})[
                            state.edges[path[0]]
                        ] = path[1:]
        edges = [
            {edge: state_ids[child] for edge, child in state.edges.items()}
            for state in states
        ]
        return cls([_smoothed_bits(state.counts) for state in states], edges)

    @classmethod
    def memoryless(cls, examples: Iterable[bytes]) -> "Automaton":
        """Build a single-state character frequency model in which every string is possible."""
        characters = bytes([END]).join([ALPHABET, *examples, b""])
        counts = np.bincount(np.frombuffer(characters, np.uint8), minlength=128)
        return cls([_smoothed_bits(counts)], [dict.fromkeys(BYTE_TO_EDGE, 0)])

    def log2_probability(self, value: bytes) -> float:
        """Return the log2 probability that the automaton generates exactly this string.

        Return negative infinity if it is rejected within the first `STRICT_LENGTH` characters.
        """
        state, log_prob = 0, 0.0
        for code in value[:STRICT_LENGTH]:
            log_prob += self.bits[state][code]
            if log_prob == -math.inf:
                return log_prob
            state = self.edges[state][BYTE_TO_EDGE[code]]
        if len(value) <= STRICT_LENGTH:
            return log_prob + self.bits[state][END]
        for code in value[STRICT_LENGTH:]:
            log_prob += max(self.bits[state][code], UNSEEN_BITS)
            edges = self.edges[state]
            state = edges.get(BYTE_TO_EDGE[code], edges.get(LETTER_EDGE, state))
        return log_prob + max(self.bits[state][END], UNSEEN_BITS)


@dataclass(eq=False)
class _State:
    counts: np.ndarray = field(default_factory=lambda: np.zeros(128, np.int32))
    edges: dict[int, "_Node"] = field(default_factory=dict)

    def successor(self, edge: int) -> "_State":
        """Return the edge's target state, converting a `_Tail` to a mutable `_State` if needed."""
        if isinstance(tail := self.edges[edge], _Tail):
            self.edges[edge] = _State(tail.counts.copy(), tail.edges)
        return self.edges[edge]


@dataclass(eq=False, slots=True)
class _Tail:
    """A lazy chain of states for one example's suffix from `place`, with no per-state tables."""

    example: bytes
    place: int = 0

    @property
    def counts(self) -> np.ndarray:
        return ONE_HOT_COUNTS[
            self.example[self.place] if self.place < len(self.example) else END
        ]

    @property
    def edges(self) -> dict[int, "_Node"]:
        if self.place == len(self.example):
            return {}
        return {
            BYTE_TO_EDGE[self.example[self.place]]: _Tail(self.example, self.place + 1)
        }


_Node = _State | _Tail


def _build_prefix_tree(examples: Iterable[bytes]) -> _State:
    root = _State()
    for example in examples:
        _merge_subtree(root, _Tail(example))
    return root


def _find_compatible_state(
    states: list[_State],
    subtree: _State,
    tolerance: float,
    mismatch_paths: dict[_Node, bytes],
) -> _State | None:
    """Return the first compatible state, if any, recording rejected ones in `mismatch_paths`."""
    for state in states:
        if state not in mismatch_paths:
            if (path := _find_mismatch_path(state, subtree, tolerance)) is None:
                return state
            mismatch_paths[state] = path
    return None


def _find_mismatch_path(
    state: _State, subtree: _State, tolerance: float
) -> bytes | None:
    """Return the edge path to the first mismatch in character or class frequencies, or None."""
    pairs = _common_successors(state, subtree, tolerance)
    batch_size = 1
    while batch := list(islice(pairs, batch_size)):
        left_counts, right_counts, paths = zip(*batch)
        left_counts = np.array(left_counts)
        right_counts = np.array(right_counts)
        m = left_counts.sum(axis=1)
        n = right_counts.sum(axis=1)
        diffs = left_counts / m[:, None] - right_counts / n[:, None]
        max_diffs = np.maximum(
            abs(diffs).max(axis=1), abs(diffs @ CLASS_MEMBERSHIP.T).max(axis=1)
        )
        if (is_mismatch := max_diffs > tolerance * (m**-0.5 + n**-0.5)).any():
            return paths[is_mismatch.argmax()]
        batch_size = min(4 * batch_size, 64)
    return None


def _common_successors(
    state: _State, subtree: _State, tolerance: float
) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """Yield the counts and the edge path for each pair of states reached by the same path."""
    queue = deque([(state, subtree, b"")])
    while queue:
        left, right, path = queue.popleft()
        # Frequencies differ by at most 1, so at this tolerance a single example matches any state.
        if tolerance >= 1 and (isinstance(left, _Tail) or isinstance(right, _Tail)):
            continue
        yield left.counts, right.counts, path
        for edge, child in right.edges.items():
            if edge in left.edges:
                queue.append((left.edges[edge], child, path + edge.to_bytes()))


def _merge_subtree(state: _State, subtree: _Node) -> None:
    """Add a subtree's counts to the states that the same strings reach from `state`."""
    queue = deque([(state, subtree)])
    while queue:
        target, source = queue.popleft()
        target.counts += source.counts
        for edge, child in source.edges.items():
            if edge in target.edges:
                queue.append((target.successor(edge), child))
            else:
                target.edges[edge] = child


def _smoothed_bits(counts: np.ndarray) -> list[float]:
    """Return Witten-Bell smoothed log2 probabilities, with a uniform prior per observed class."""
    prior = (
        CLASS_MEMBERSHIP @ counts / counts.sum() / CLASS_MEMBERSHIP.sum(axis=1)
    ) @ CLASS_MEMBERSHIP
    n_distinct = np.count_nonzero(counts)
    with np.errstate(divide="ignore"):
        return np.log2(
            (counts + n_distinct * prior) / (counts.sum() + n_distinct)
        ).tolist()
