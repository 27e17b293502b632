"""Elias-Fano encoding of sorted integers, using about ``2 + log2(max_value / count)`` bits each.

The low bits of the values are bit-packed. The high bits are unary-coded: the value at index ``i``
sets bit ``high + i``. All queries are vectorised.
"""

from functools import cached_property

import numpy as np

_HEADER = np.dtype([("count", "<i8"), ("width", "<i8")])
# Low bits are read with one byte-aligned 64-bit load, which may start up to 7 bits early.
_MAX_BIT_WIDTH = 56


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of non-negative integers."""
    count = len(values)
    max_value = int(values.max(initial=0))
    width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), _MAX_BIT_WIDTH)
    value_bytes = values.astype("<u8").view(np.uint8).reshape(count, 8)
    low = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
    high = np.zeros(count + (max_value >> width) + 1, bool)
    high[(values >> width) + np.arange(count)] = True
    low_bytes, high_bytes = (
        np.packbits(bits, bitorder="little").tobytes() for bits in (low, high)
    )
    return (
        np.array((count, width), _HEADER).tobytes() + low_bytes + bytes(8) + high_bytes
    )


class EliasFano:
    """A zero-copy view over an encoded buffer, which may be memory-mapped."""

    def __init__(self, encoded: np.ndarray):
        self._count, self._width = np.frombuffer(encoded, _HEADER, 1).item()
        num_low_bytes = (self._count * self._width + 7) // 8
        self._low = np.ndarray(
            num_low_bytes + 1, "V8", encoded, _HEADER.itemsize, strides=1
        )
        self._high = encoded[_HEADER.itemsize + num_low_bytes + 8 :]

    def __len__(self) -> int:
        return self._count

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return (self._ones.take(indices) - indices) << self._width | self._low_at(
            indices
        )

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first entry >= each value, and whether it is an exact match.

        The high bits select a bucket directly, and its low bits are then binary-searched.
        """
        last_bucket = len(self._zeros) - 1
        high = values >> self._width
        low = values & ((1 << self._width) - 1)
        bucket = np.minimum(high, last_bucket)
        ends = self._zeros.take(bucket) - bucket
        starts = np.where(
            bucket > 0, self._zeros.take(np.maximum(bucket - 1, 0)) - bucket + 1, 0
        )
        starts[high > last_bucket] = self._count

        pending = np.flatnonzero(starts < ends)
        start, size, target = (
            column.take(pending) for column in (starts, ends - starts, low)
        )
        while len(pending):
            half = size >> 1
            start += (self._low_at(start + half) < target) * (size - half)
            starts[pending] = start
            active = np.flatnonzero(half > 0)
            pending, start, size, target = (
                c.take(active) for c in (pending, start, half, target)
            )
        return starts, (starts < ends) & (self._low_at(starts) == low)

    def _low_at(self, indices: np.ndarray) -> np.ndarray:
        bit_pos = indices * self._width
        return (self._low[bit_pos >> 3].view("<i8") >> (bit_pos & 7)) & (
            (1 << self._width) - 1
        )

    @cached_property
    def _ones(self) -> np.ndarray:
        return _build_select_index(self._high)

    @cached_property
    def _zeros(self) -> np.ndarray:
        return _build_select_index(~self._high)


def _build_select_index(bits: np.ndarray) -> np.ndarray:
    """Return the position of each set bit. This takes one pass, so it is not persisted."""
    return np.flatnonzero(np.unpackbits(bits, bitorder="little").view(bool)).astype(
        np.uint32
    )
