"""Bin packing on a histogram of sizes: Martello-Toth reduction, then best fit decreasing.

Items of the same size are interchangeable, so both steps work on counts and fill identical bins in
bulk. Their cost depends only on the capacity, not on the number of items.

The reduction follows Martello and Toth, "Lower Bounds and Reduction Procedures for the Bin
Packing Problem" (1990). A bin dominates another if the other's items can be grouped so that each
group is no larger than a different item of the first. If a bin of up to three items dominates every
other way to pack one of them, some optimal packing contains that bin, so it is fixed permanently.
"""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np

LARGEST_FIXED_SET = 3


@dataclass(frozen=True)
class Bins:
    """A group of `count` identical bins whose `content` is ordered (size, copies) pairs."""

    count: int
    content: tuple[tuple[int, int], ...]

    @property
    def load(self) -> int:
        """The total size of the items in a single bin."""
        return sum(size * copies for size, copies in self.content)


def plan_bins(histogram: np.ndarray) -> tuple[list[Bins], list[Bins]]:
    """Return the bins fixed by dominance and the best-fit bins for the remaining items.

    `histogram[size]` counts the items of each size from 1, and its last index is the capacity.
    """
    fixed_bins, remaining = reduce_by_dominance(histogram)
    return fixed_bins, best_fit_decreasing(remaining)


def reduce_by_dominance(histogram: np.ndarray) -> tuple[list[Bins], np.ndarray]:
    """Fix dominating bins until none remain. Return them and the reduced histogram."""
    counts = histogram.copy()
    fixed_bins = []
    prev_n_fixed = -1
    while len(fixed_bins) > prev_n_fixed:
        prev_n_fixed = len(fixed_bins)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (items := _dominating_bin(counts, size)):
                # Removing items adds no alternatives, so the bin dominates until its items run out.
                n_bins = int(min(counts[item] // items.count(item) for item in items))
                np.subtract.at(counts, list(items), n_bins)
                fixed_bins.append(Bins(n_bins, tuple((item, 1) for item in items)))
    return fixed_bins, counts


def best_fit_decreasing(histogram: np.ndarray) -> list[Bins]:
    """Pack each item, in descending size order, into the fullest bin that can hold it."""
    capacity = len(histogram) - 1
    residuals: list[int] = []
    bin_groups: list[Bins] = []

    def insert_bins(count: int, content: tuple[tuple[int, int], ...]) -> None:
        if count and content:
            bins = Bins(count, content)
            index = bisect_left(residuals, capacity - bins.load)
            residuals.insert(index, capacity - bins.load)
            bin_groups.insert(index, bins)

    for size in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[size])
        while n_remaining:
            index = bisect_left(residuals, size)
            if index < len(residuals):
                residual, bins = residuals.pop(index), bin_groups.pop(index)
            else:
                residual, bins = capacity, Bins(n_remaining, ())
            # The chosen bin remains the best fit until it cannot hold another item of this size.
            copies = min(residual // size, n_remaining)
            n_filled = min(bins.count, n_remaining // copies)
            insert_bins(n_filled, (*bins.content, (size, copies)))
            insert_bins(bins.count - n_filled, bins.content)
            n_remaining -= n_filled * copies
    return bin_groups


def _dominating_bin(counts: np.ndarray, size: int) -> tuple[int, ...] | None:
    """Return the item sizes of a dominating bin for an item of `size`, or None if none is found."""
    residual = len(counts) - 1 - size
    available = counts[: residual + 1] - (np.arange(residual + 1) == size)
    candidates = np.repeat(
        np.arange(residual + 1), np.minimum(available, LARGEST_FIXED_SET)
    )
    if not len(candidates):
        return (size,)
    largest = int(candidates[-1])
    if largest == residual or len(candidates) == 1 or candidates[:2].sum() > residual:
        return size, largest
    if (
        len(candidates) >= LARGEST_FIXED_SET
        and candidates[:LARGEST_FIXED_SET].sum() <= residual
    ):
        return None
    # At most two more items fit. Pair each with the largest partner that is no larger than it.
    n_fitting = np.searchsorted(candidates, residual - candidates, "right")
    partner_indices = np.minimum(n_fitting, np.arange(len(candidates))) - 1
    partner_sizes = np.where(partner_indices >= 0, candidates[partner_indices], 0)
    exceeds_largest = candidates + partner_sizes > largest
    if not exceeds_largest.any():
        return size, largest
    return (
        (size, largest, int(partner_sizes[-1]))
        if partner_sizes[exceeds_largest].max() <= partner_sizes[-1]
        else None
    )
