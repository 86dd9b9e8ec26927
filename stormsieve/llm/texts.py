"""Text batches stored as flat byte buffers, so tasks avoid per-word Python loops."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from stormsieve.llm.arrays import from_binary
from stormsieve.llm.lexicon import span_keys

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def byte_complement(byte_set: bytes) -> bytes:
    """Return all byte values that are not in `byte_set`."""
    return bytes(range(256)).translate(None, byte_set)


@dataclass(frozen=True)
class Words:
    """The byte spans of the words in a batch, with the offset of each text's first word."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def keys(self) -> np.ndarray:
        """Return the `Lexicon` lookup key of each word."""
        return span_keys(self.raw, self.starts, self.ends)


@dataclass(frozen=True)
class Texts:
    """A batch of texts as concatenated UTF-8 bytes, with the offset of each text."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        data, offsets = from_binary(column, "u1")
        return cls(data.tobytes(), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        """The raw bytes as a NumPy array."""
        return np.frombuffer(self.raw, np.uint8)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.offsets)

    def among(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in `byte_set`."""
        return np.frombuffer(
            self.raw.translate(bytes(b in byte_set for b in range(256))), bool
        )

    def count(
        self, byte_set: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the bytes in each span that are in `byte_set`."""
        positions = np.flatnonzero(self.among(byte_set))
        return np.searchsorted(positions, ends) - np.searchsorted(positions, starts)

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets within the batch to code point offsets."""
        return byte_offsets - np.searchsorted(self._continuations, byte_offsets)

    def words(self, separators: bytes = WHITE_SPACE) -> Words:
        """Split each text into words: maximal runs of bytes that are not in `separators`."""
        in_word = self.among(byte_complement(separators))
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return Words(self.raw, starts, ends, np.searchsorted(starts, self.offsets))

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)
