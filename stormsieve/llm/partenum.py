"""PartEnum signatures: sets that meet the similarity threshold are guaranteed to share one.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (VLDB 2006).

Similar sets differ in at most k elements, where k depends on the size of the smaller set. Sizes are
grouped into power-of-two bands. A set gets signatures for its own band, and for the band below if a
matching set could be that small. For each band, the element domain is split into more than k / 2
partitions of three parts each. Some partition then contains at most one difference, so two of its
parts contain none. The signatures enumerate those subsets: one per partition and omitted part.

Some signatures are very frequent, such as those of empty parts or widely quoted passages, so prefix
filtering is applied. Signatures are ordered by ascending frequency, and each set keeps the shortest
prefix that k differences cannot fully invalidate. The rarest signature shared by two similar sets
is in both prefixes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from stormsieve.llm.lexicon import GOLDEN_RATIO, mix64

PARTS = 3
# Extra partitions give even the smallest sets a choice of signatures.
SPARE_PARTITIONS = 4
SIGNATURE_BITS = 56
# Frequencies are quantised to three steps per doubling to fit in the remaining seven bits.
STEPS_PER_OCTAVE = 3
MAX_STEP = 127


@dataclass(frozen=True)
class BandSignatures:
    """A set's signatures for one band, and the maximum Hamming distance to a match in that band."""

    signatures: np.ndarray
    filled: np.ndarray
    differences: int

    def rarest_shared(self, counts: np.ndarray) -> np.ndarray:
        """Prefix-filter the signatures by frequency and drop those unique to this set."""
        ranks = (_quantise_counts(counts) << SIGNATURE_BITS | self.signatures).reshape(
            PARTS, -1
        )
        # One difference can invalidate any two signatures of a partition; all three require two.
        boundary_ranks = np.concatenate([ranks.min(axis=0), ranks.max(axis=0)])
        cutoff = np.partition(boundary_ranks, self.differences)[self.differences]
        return self.signatures[(ranks.ravel() <= cutoff) & (counts > 1)]

    def commonness(self, counts: np.ndarray) -> float:
        """Score how widely the content is shared. Among near-duplicates, the original is highest."""
        return float(_quantise_counts(counts[self.filled]).mean())


def compute_signatures(
    elements: np.ndarray, threshold_pct: int
) -> Sequence[BandSignatures]:
    """Compute signatures of a set of random 64-bit integers for a Jaccard threshold of 50-100%."""
    size = len(elements)
    min_match_size = -(-size * threshold_pct // 100)
    bands = {(n - 1).bit_length() for n in (size, min_match_size) if n}
    return [
        _compute_band_signatures(elements, band, threshold_pct)
        for band in sorted(bands, reverse=True)
    ]


def _compute_band_signatures(
    elements: np.ndarray, band: int, threshold_pct: int
) -> BandSignatures:
    n_partitions = 3 * _max_differences(2**band, threshold_pct) // 4 + SPARE_PARTITIONS
    n_parts = PARTS * n_partitions
    parts = np.zeros(n_parts, np.uint64)
    np.add.at(
        parts, ((elements >> 32) * np.uint64(n_parts) >> 32).view(np.int64), elements
    )
    parts = parts.reshape(PARTS, n_partitions)
    subsets = (parts.sum(axis=0) - parts).ravel()
    subset_ids = np.arange(band << 32, (band << 32) + n_parts, dtype=np.uint64)
    signatures = mix64(subsets + subset_ids * GOLDEN_RATIO) >> (64 - SIGNATURE_BITS)
    max_differences = _max_differences(min(len(elements), 2**band), threshold_pct)
    return BandSignatures(signatures.view(np.int64), subsets != 0, max_differences)


def _max_differences(smaller_size: int, threshold_pct: int) -> int:
    return smaller_size * (100 - threshold_pct) // threshold_pct


def _quantise_counts(counts: np.ndarray) -> np.ndarray:
    steps = STEPS_PER_OCTAVE * np.log2(np.maximum(counts, 1))
    return np.minimum(steps, MAX_STEP).astype(np.int64)
