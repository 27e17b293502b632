"""A sparse matrix for use inside Spark tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# Bytes gathered from a dense matrix at a time, sized to fit in the CPU cache.
_GATHER_BYTES = 2**18


class SparseRows(NamedTuple):
    """A sparse matrix stored as flat ``columns`` and ``values``, with rows sorted by length.

    ``order`` holds the original row indices and ``lengths`` the number of entries per row. Rows of
    equal length are multiplied together without padding, so each row's product is independent of
    the other rows.
    """

    order: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray) -> Self:
        """Build a matrix from entries in row-major order."""
        order = np.argsort(lengths, kind="stable")
        offsets = np.cumsum(lengths)[order] - np.cumsum(lengths[order])
        permutation = np.arange(len(columns)) + offsets.repeat(lengths[order])
        return cls(
            order,
            lengths[order],
            columns[permutation].astype(np.int32),
            values[permutation],
        )

    @classmethod
    def of_vectors(cls, vectors: pa.StructArray, intercept_index: int) -> Self:
        """Build from unwrapped Spark ML sparse vectors, adding a 1 at ``intercept_index``."""
        indices = vectors.field("indices")
        values = vectors.field("values")
        lengths = indices.value_lengths().to_numpy()
        row_ends = np.cumsum(lengths)
        columns = np.insert(indices.flatten().to_numpy(), row_ends, intercept_index)
        return cls.of(
            lengths + 1, columns, np.insert(values.flatten().to_numpy(), row_ends, 1)
        )

    def transposed(self, num_cols: int) -> Self:
        """Return the transpose. ``num_cols`` is the column count of the original matrix."""
        column_order = np.argsort(self.columns, kind="stable")
        rows = self.order.repeat(self.lengths)[column_order]
        return self.of(
            np.bincount(self.columns, minlength=num_cols),
            rows,
            self.values[column_order],
        )

    def split(self, min_density: float) -> tuple[np.ndarray, np.ndarray, Self]:
        """Split off the columns populated in at least a ``min_density`` fraction of the rows.

        Return their indices, their values as a dense matrix, and the sparse remainder.
        """
        is_dense_col = np.bincount(self.columns) >= min_density * len(self.order)
        rows = self.order.repeat(self.lengths)
        dense_mask = is_dense_col[self.columns]
        dense = np.zeros((len(self.order), is_dense_col.sum()), self.values.dtype)
        dense[
            rows[dense_mask], np.cumsum(is_dense_col)[self.columns[dense_mask]] - 1
        ] = self.values[dense_mask]
        lengths = np.bincount(rows[~dense_mask], minlength=len(self.order))[self.order]
        sparse = self.of(lengths, self.columns[~dense_mask], self.values[~dense_mask])
        return (
            np.flatnonzero(is_dense_col),
            dense,
            sparse._replace(order=self.order[sparse.order]),
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        product = np.zeros((len(self.order), dense.shape[1]), dense.dtype)
        for rows, block in self._product_blocks(dense):
            product[rows] = block
        return product

    def add_product(self, dense: np.ndarray, out: np.ndarray) -> None:
        """Add ``times(dense)`` to ``out`` in place, without allocating the full product."""
        for rows, block in self._product_blocks(dense):
            block += out.take(rows, axis=0)
            out[rows] = block

    def _product_blocks(
        self, dense: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and product for each block of non-empty rows.

        The output buffer is reused, so each block overwrites the previous one.
        """
        if self.columns.max(initial=-1) >= len(dense):
            raise IndexError("The dense matrix has too few rows")
        num_cols, cursor = dense.shape[1], 0
        block_size = max(_GATHER_BYTES // (num_cols * dense.itemsize), 1)
        buffer = np.empty((self.lengths.max(initial=block_size), num_cols), dense.dtype)
        block = np.empty((block_size, 1, num_cols), dense.dtype)
        for block_start in range(
            np.searchsorted(self.lengths, 1), len(self.order), block_size
        ):
            lengths = self.lengths[block_start : block_start + block_size]
            run_starts = np.flatnonzero(np.diff(lengths, prepend=0)).tolist()
            for start, end in pairwise([*run_starts, len(lengths)]):
                length = int(lengths[start])
                chunk_size = max(block_size // length, 1)
                entry_slice = slice(cursor, cursor := cursor + (end - start) * length)
                columns = self.columns[entry_slice].reshape(-1, length)
                values = self.values[entry_slice].reshape(-1, 1, length)
                scratch = buffer[: chunk_size * length].reshape(-1, length, num_cols)
                out = block[start:end]
                # With one entry per row, ``matmul`` would fall back to a slow loop.
                multiply = np.multiply if length == 1 else np.matmul
                for offset in range(0, end - start, chunk_size):
                    indices = columns[offset : offset + chunk_size]
                    # Clip mode avoids the extra output copy ``take`` makes when checking bounds.
                    gathered = dense.take(
                        indices, axis=0, out=scratch[: len(indices)], mode="clip"
                    )
                    multiply(
                        values[offset : offset + chunk_size],
                        gathered,
                        out=out[offset : offset + chunk_size],
                    )
            yield self.order[block_start : block_start + block_size], block[
                : len(lengths), 0
            ]
