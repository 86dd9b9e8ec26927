"""NumPy hash tables for vectorised batch lookups of byte strings.

A Python dictionary would take three times the memory and several times as long per word.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from stormsieve.llm.arrays import binary_view, from_binary

KEY_BYTES = 16
KEY_MASKS = (np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8) * np.uint8(255)).view("<u8")
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# A cache is cleared once its estimated size exceeds this limit.
CACHE_BYTES = 128 * 2**20
CACHE_ENTRY_BYTES = 32
ABSENT = -1


def span_keys(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Encode each span as two uint64 values: its bytes and length, or a hash if over 15 bytes."""
    sizes = np.minimum(ends - starts, KEY_BYTES)
    windows = np.ndarray(
        len(raw) + 1, f"V{KEY_BYTES}", raw + bytes(KEY_BYTES), strides=1
    )
    keys = windows[starts].view("<u8").reshape(-1, 2) & KEY_MASKS.take(sizes, axis=0)
    long_indices = np.flatnonzero(sizes == KEY_BYTES)
    digests = map(
        xxh3_128_digest, span_bytes(raw, starts[long_indices], ends[long_indices])
    )
    keys[long_indices] = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    keys.view(np.uint8)[:, -1] = sizes
    return keys


def span_bytes(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Return the bytes of each span."""
    return [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def key_hashes(keys: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each key that is stable across processes."""
    return mix64(keys[:, 0] + mix64(keys[:, 1]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Lexicon:
    """A linear-probing hash table that assigns each distinct key a sequential code from 0."""

    def __init__(self) -> None:
        self._keys = np.zeros((1, 2), np.uint64)
        self._slots = np.full(2, ABSENT, np.int32)
        self._size = 0

    def __len__(self) -> int:
        return self._size

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the code of each key, or `ABSENT` if it is not found."""
        return self._probe(keys, adding=False)[0]

    def add(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Insert keys and return their codes, plus an index into `keys` per new code, in order."""
        self._reserve(self._size + len(keys))
        return self._probe(keys, adding=True)

    def _probe(self, keys: np.ndarray, adding: bool) -> tuple[np.ndarray, np.ndarray]:
        codes = np.empty(len(keys), np.int32)
        indices = np.arange(len(keys))
        slots = self._home_slots(keys)
        new_indices = [indices[:0]]
        while len(indices):
            slot_codes = self._slots.take(slots)
            if adding:
                free = np.flatnonzero(slot_codes == ABSENT)
                # When several keys collide on the same free slot, the last write wins.
                self._slots[slots[free]] = free
                inserted = free[self._slots[slots[free]] == free]
                new_codes = np.arange(self._size, self._size + len(inserted))
                self._slots[slots[inserted]], self._keys[new_codes] = (
                    new_codes,
                    keys[inserted],
                )
                self._size += len(inserted)
                slot_codes[free] = self._slots[slots[free]]
                new_indices.append(indices[inserted])
            codes[indices] = slot_codes
            diff = self._keys.take(slot_codes, axis=0) ^ keys
            collisions = np.flatnonzero(
                (diff[:, 0] | diff[:, 1] != 0) & (slot_codes != ABSENT)
            )
            indices = indices[collisions]
            keys = keys.take(collisions, axis=0)
            slots = (slots[collisions] + 1) & (len(self._slots) - 1)
        return codes, np.concatenate(new_indices)

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = (keys[:, 0] ^ (keys[:, 1] * GOLDEN_RATIO)) * GOLDEN_RATIO
        return (hashes >> (65 - len(self._slots).bit_length())).view(np.int64)

    def _reserve(self, size: int) -> None:
        self._keys = _ensure_capacity(self._keys, self._size, size)
        if 3 * size <= 2 * len(self._slots):
            return
        self._slots = np.full(1 << (3 * size // 2).bit_length(), ABSENT, np.int32)
        codes = np.arange(self._size)
        slots = self._home_slots(self._keys[: self._size])
        while len(codes):
            free = self._slots[slots] == ABSENT
            self._slots[slots[free]] = codes[free]
            pending = self._slots[slots] != codes
            codes = codes[pending]
            slots = (slots[pending] + 1) & (len(self._slots) - 1)


class SpanCache:
    """Caches the result of an expensive function per byte string, up to about `CACHE_BYTES`.

    `compute` maps a list of byte strings to a binary array with one result per input.
    """

    def __init__(self, compute: Callable[[list[bytes]], pa.Array]) -> None:
        self._compute = compute
        self._forget()

    def results(self, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return a binary array with the result for each span of `raw`, computing cache misses."""
        if (
            CACHE_ENTRY_BYTES * len(self._lexicon) + self._offsets[len(self._lexicon)]
            > CACHE_BYTES
        ):
            self._forget()
        codes, misses = self._lexicon.add(span_keys(raw, starts, ends))
        if len(misses):
            self._append(self._compute(span_bytes(raw, starts[misses], ends[misses])))
        return binary_view(self._pool, self._offsets[: len(self._lexicon) + 1]).take(
            codes
        )

    def _append(self, results: pa.Array) -> None:
        data, offsets = from_binary(results, "u1")
        start = len(self._lexicon) - len(results)
        stop = len(self._lexicon) + 1
        used_bytes = self._offsets[start]
        self._pool = _ensure_capacity(self._pool, used_bytes, used_bytes + len(data))
        self._offsets = _ensure_capacity(self._offsets, start, stop)
        self._pool[used_bytes : used_bytes + len(data)] = data
        self._offsets[start:stop] = used_bytes + offsets

    def _forget(self) -> None:
        self._lexicon = Lexicon()
        self._pool, self._offsets = np.zeros(0, np.uint8), np.zeros(1, np.int64)


def _ensure_capacity(rows: np.ndarray, n_used: int, min_capacity: int) -> np.ndarray:
    if min_capacity <= len(rows):
        return rows
    resized = np.zeros((max(min_capacity, 2 * len(rows)), *rows.shape[1:]), rows.dtype)
    resized[:n_used] = rows[:n_used]
    return resized
