"""NumPy helpers for ragged arrays and integer columns."""

import struct
from collections.abc import Sequence

import numpy as np
import zstandard

_COLUMN_HEADER = struct.Struct("<QB")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each run."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows of non-negative integer columns, and the inverse indices."""
    keys = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= radix
        keys += column
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    inverse_indices = np.empty(len(keys), np.int64)
    inverse_indices[order] = np.cumsum(is_run_start) - 1
    unique_indices = order[is_run_start]
    return [column[unique_indices] for column in columns], inverse_indices


def pack_columns(*columns: np.ndarray) -> bytes:
    """Byte-shuffle non-negative integer columns and compress them with Zstandard."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for column in columns:
        width = (int(column.max(initial=0)).bit_length() + 7) // 8
        chunks.append(compressor.compress(_COLUMN_HEADER.pack(len(column), width)))
        for byte in range(width):
            chunks.append(compressor.compress((column >> 8 * byte).astype(np.uint8)))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack_columns(packed: bytes) -> list[np.ndarray]:
    """Decode the output of ``pack_columns`` into int32 columns, or int64 where needed."""
    buffer = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    columns, offset = [], 0
    while offset < len(buffer):
        length, width = _COLUMN_HEADER.unpack_from(buffer, offset)
        offset += _COLUMN_HEADER.size
        value_bytes = np.zeros((length, 4 if width < 4 else 8), np.uint8)
        for byte in range(width):
            value_bytes[:, byte] = np.frombuffer(buffer, np.uint8, length, offset)
            offset += length
        columns.append(value_bytes.view(f"<i{value_bytes.shape[1]}").ravel())
    return columns
