"""Slow, literal versions of the models and the parser, which work on plain rows."""

import math
import re
from dataclasses import dataclass, field

import numpy as np

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
WHITESPACE = " \t\r\n"


def parse_line(text: str) -> tuple[int, dict[str, float]] | None:
    """A line's label and features, or None if it is blank or malformed."""
    risk, *tokens = text.strip(WHITESPACE).split(" ")
    pairs = [token.split(":")[:2] for token in tokens if ":" in token]
    for spelled in [risk, *(value for _, value in pairs)]:
        spelled = spelled.strip(WHITESPACE)
        is_number = NUMBER_PATTERN.fullmatch(spelled) and math.isfinite(float(spelled))
        if not is_number and spelled.lower() != "nan":
            return None
    last = {index: float(value) for index, value in pairs}
    return int(float(risk) >= 0.3), {k: v for k, v in last.items() if not math.isnan(v)}


def distinct_samples(texts: list[str]) -> set[tuple[int, frozenset]]:
    """The distinct labels and feature sets of some lines."""
    parsed = filter(None, map(parse_line, texts))
    return {(label, frozenset(features.items())) for label, features in parsed}


def two_sided_p(t: float, degrees: int) -> float:
    """Student's tail probability."""
    return f_tail_p(t * t, 1, degrees)


def f_tail_p(f: float, k: int, degrees: int) -> float:
    """The F distribution's tail probability, by integrating in the angle atan(sqrt(k f / df))."""
    nodes, weights = np.polynomial.legendre.leggauss(96)
    start = math.atan(math.sqrt(k * f / degrees))
    half = (min(math.pi / 2, start + 12 / math.sqrt(degrees)) - start) / 2
    angles = start + half * (nodes + 1)
    area = (
        half * weights @ (np.sin(angles) ** (k - 1) * np.cos(angles) ** (degrees - 1))
    )
    scale = (
        math.lgamma((degrees + k) / 2) - math.lgamma(degrees / 2) - math.lgamma(k / 2)
    )
    return 2 * area * math.exp(scale)


def sse(y: np.ndarray) -> float:
    """The squared deviations from the mean."""
    return float(((y - y.mean()) ** 2).sum())


def r_squared(y: np.ndarray, predicted: np.ndarray) -> float | None:
    """None unless y varies."""
    return 1 - ((y - predicted) ** 2).sum() / sse(y) if len(set(y)) > 1 else None


class Line:
    """Least squares with an intercept, leaving out each column that adds no rank."""

    def __init__(self, x: np.ndarray, y: np.ndarray) -> None:
        design = np.column_stack([np.ones(len(y)), x])
        self.kept = []
        for column in range(design.shape[1]):
            if np.linalg.matrix_rank(design[:, [*self.kept, column]]) > len(self.kept):
                self.kept.append(column)
        inverse = np.linalg.pinv(design[:, self.kept])
        self.estimates = dict(zip(self.kept, inverse @ y))
        self.variances = dict(zip(self.kept, (inverse**2).sum(axis=1)))
        self.residuals = y - self.predict(x)
        self.rss = float((self.residuals**2).sum())
        self.degrees = len(y) - len(self.kept)

    def predict(self, x: np.ndarray) -> np.ndarray:
        design = np.column_stack([np.ones(len(x)), x])
        return design[:, self.kept] @ np.array(list(self.estimates.values()))


@dataclass
class Tree:
    """A node of a regression tree, with its subtree."""

    y: np.ndarray
    node_id: int = 1
    column: int | None = None
    cut: float | None = None
    children: list["Tree"] = field(default_factory=list)

    @classmethod
    def grow(cls, x: np.ndarray, y: np.ndarray, node_id: int = 1) -> "Tree":
        """Try every cut of every column at every node."""
        options = []
        for column in range(x.shape[1] if len(y) >= 20 and node_id < 2**30 else 0):
            values = np.unique(x[:, column])
            for cut in (values[1:] + values[:-1]) / 2:
                below = x[:, column] < cut
                if 7 <= below.sum() <= len(y) - 7:
                    options.append(
                        (sse(y) - sse(y[below]) - sse(y[~below]), column, cut)
                    )
        best = max((gain for gain, _, _ in options), default=0)
        if best <= 1e-9:
            return cls(y, node_id)
        _, column, cut = next(option for option in options if option[0] >= best - 1e-9)
        sides = enumerate([x[:, column] < cut, x[:, column] >= cut])
        children = [cls.grow(x[side], y[side], 2 * node_id + n) for n, side in sides]
        return cls(y, node_id, column, cut, children)

    def pruned(self, cp: float, root_sse: float | None = None) -> "Tree":
        """The smallest subtree with the least error plus cp x root error per leaf."""
        root_sse = sse(self.y) if root_sse is None else root_sse
        children = [child.pruned(cp, root_sse) for child in self.children]
        split = Tree(self.y, self.node_id, self.column, self.cut, children)
        cost = sum(sse(leaf.y) + cp * root_sse for leaf in split.leaves())
        return (
            split
            if cost < sse(self.y) + cp * root_sse - 1e-9
            else Tree(self.y, self.node_id)
        )

    def nodes(self) -> list["Tree"]:
        return [self, *(node for child in self.children for node in child.nodes())]

    def leaves(self) -> list["Tree"]:
        return [node for node in self.nodes() if not node.children]

    def leaf_of(self, row: np.ndarray) -> "Tree":
        if not self.children:
            return self
        return self.children[int(row[self.column] >= self.cut)].leaf_of(row)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.array([self.leaf_of(row).y.mean() for row in x])
