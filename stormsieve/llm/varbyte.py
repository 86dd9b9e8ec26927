"""Byte-aligned variable-length integer encoding, with lengths stored in separate control bytes.

The layout follows Lemire, Kurz and Rupp, "Stream VByte" (2018). Each value takes one to four
little-endian data bytes. A control byte packs the lengths of four values into two bits each, with
the first value in the least significant bits. Decoding is branchless: a lookup table maps each
control byte to a mask of which of its group's sixteen bytes are stored.
"""

import numpy as np

GROUP = 4
SHIFTS = 2 * np.arange(GROUP, dtype=np.uint8)
EXTRA_BYTES = (np.arange(256)[:, None] >> SHIFTS) & 3
STORED_BYTES = (np.arange(4) <= EXTRA_BYTES[:, :, None]).reshape(256, 4 * GROUP)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit integers as control and data bytes, zero-padding the last group."""
    padded = np.zeros(GROUP * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    extra_bytes = sum((padded >= 256**size).view(np.uint8) for size in (1, 2, 3))
    control = sum(extra_bytes[i::GROUP] << shift for i, shift in enumerate(SHIFTS))
    return (
        control.tobytes(),
        padded.view(np.uint8).take(_stored_byte_indices(control)).tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the first `count` values as little-endian unsigned 32-bit integers."""
    buffer = np.zeros(4 * GROUP * len(control), np.uint8)
    buffer[_stored_byte_indices(np.frombuffer(control, np.uint8))] = np.frombuffer(
        data, np.uint8
    )
    return buffer.view("<u4")[:count]


def control_size(count: int) -> int:
    """Return the number of control bytes needed for `count` values."""
    return -(-count // GROUP)


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(STORED_BYTES.take(control, axis=0))
