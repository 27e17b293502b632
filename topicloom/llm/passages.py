"""TF-IDF vectors of overlapping text passages, and the randomised SVD of the passage matrix."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
)
from topicloom.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    rebatch_by_bytes,
)
from topicloom.llm.words import HashedWords, plain_words
from topicloom.model.sparse import SparseRows

# A passage is two strides long, so any span of STRIDE words is contained in some passage.
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
# Words are hashed into this many buckets, which fixes the size of all per-term arrays.
# Term 0 is reserved for padding.
NUM_TERM_BUCKETS = 2**19
# Clip IDF so that every word has some weight and rare-word weights do not grow with corpus size.
IDF_RANGE = (0.1, 7.0)

_STRIDES_PER_MATMUL = 256
# Diagonal shift: directions where the guide's eigenvalue is below this stay random.
_GUIDE_SHIFT = 1e-3
# Eigenvalues below this fraction of the largest are treated as rounding error.
_NOISE_THRESHOLD = 1e-6
_NUM_SLICES = 16
_AGGREGATION_FAN_IN = 64


def hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes & np.uint64(NUM_TERM_BUCKETS - 1), 1).astype(np.int32)


def inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute the IDF of every term over the passages of all texts. Term 0 gets an IDF of 0.

    Counting passages rather than texts preserves the weight of a sentence that many texts quote.
    """

    def count_passage_freqs(batches: Batches) -> np.ndarray:
        totals = np.zeros(NUM_TERM_BUCKETS)
        for batch in rebatch_by_bytes(batches):
            terms = hashes_to_term_ids(plain_words(batch["text"]).hashes)
            padded = np.pad(terms, (0, -len(terms) % PASSAGE_WORDS))
            windows = np.sort(padded.reshape(-1, PASSAGE_WORDS))
            np.add.at(totals, windows[np.diff(windows, prepend=0) > 0], 1.0)
            totals[0] += len(windows)
        return totals

    passage_freqs = _sum_over_partitions(texts, count_passage_freqs, NUM_TERM_BUCKETS)
    idf = (
        np.log((passage_freqs[0] + 1) / (passage_freqs + 1))
        .clip(*IDF_RANGE)
        .astype(np.float32)
    )
    idf[0] = 0
    return idf


@dataclass(frozen=True)
class Passages:
    """A sparse matrix with one L2-normalised TF-IDF row per passage.

    ``strides`` holds the term ids of all texts, one stride per row. Passage ``i`` spans rows
    ``first[i]`` and ``first[i] + 1``, and starts at word ``offset[i]`` of text ``text[i]``.
    """

    strides: np.ndarray
    first: np.ndarray
    text: np.ndarray
    offset: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, words: HashedWords, idf: np.ndarray) -> "Passages":
        counts = words.counts
        num_strides = np.where(counts > 0, np.maximum(-(-counts // STRIDE), 2), 0)
        starts = lengths_to_offsets(num_strides)
        num_passages = np.maximum(num_strides - 1, 0)
        strides = np.zeros((starts[-1], STRIDE), np.int32)
        strides.ravel()[concat_ranges(STRIDE * starts[:-1], counts)] = (
            hashes_to_term_ids(words.hashes)
        )
        first_stride = concat_ranges(starts[:-1], num_passages)

        terms = np.sort(
            np.hstack([strides[first_stride], strides[first_stride + 1]]), axis=1
        ).ravel()
        is_run_start = run_start_mask(terms)
        is_run_start[::PASSAGE_WORDS] = True
        positions = np.arange(len(terms), dtype=np.int32)
        # The n-th occurrence of a term (zero-based) adds 2n + 1 to its squared frequency.
        increments = (
            2 * (positions - np.maximum.accumulate(positions * is_run_start)) + 1
        )
        squares = np.square(idf.take(terms)) * increments.astype(np.float32)
        norms = np.sqrt(squares.reshape(-1, PASSAGE_WORDS).sum(axis=1))
        return cls(
            strides,
            first_stride,
            lengths_to_run_ids(num_passages),
            STRIDE * concat_ranges(0, num_passages),
            norms,
        )

    def holding(self, text_idx: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the last passage containing word ``word_idx`` of each given text."""
        last_passage = np.searchsorted(self.text, text_idx, "right") - 1
        return np.minimum(
            np.searchsorted(self.text, text_idx) + word_idx // STRIDE, last_passage
        )

    def times(self, term_to_row: np.ndarray, weighted: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix whose row ``term_to_row[term]`` is already IDF-weighted."""
        sums = np.empty((len(self.strides), weighted.shape[1]), np.float32)
        ones = np.ones(STRIDE, np.float32)
        for start in range(0, len(sums), _STRIDES_PER_MATMUL):
            block = slice(start, start + _STRIDES_PER_MATMUL)
            np.matmul(
                ones,
                weighted.take(term_to_row.take(self.strides[block]), axis=0),
                out=sums[block],
            )
        return (sums[self.first] + sums[self.first + 1]) / self.norms[:, None]

    def add_transposed_times(
        self, term_to_row: np.ndarray, dense: np.ndarray, total: np.ndarray
    ) -> None:
        """Add this matrix's transpose times ``dense`` to ``total``, omitting the IDF factor."""
        by_stride = np.zeros((len(self.strides), dense.shape[1]), np.float32)
        by_stride[self.first] = dense / self.norms[:, None]
        by_stride[self.first + 1] += by_stride[self.first]
        target_rows = term_to_row.take(self.strides.ravel())
        positions = np.flatnonzero(target_rows)
        # Downcast because NumPy uses radix sort for narrow integer types.
        nonzero_rows = target_rows[positions].astype(np.min_scalar_type(len(total)))
        stride_indices = positions[np.argsort(nonzero_rows, kind="stable")] // STRIDE
        counts = np.bincount(nonzero_rows, minlength=len(total))
        total += SparseRows.of(
            counts, stride_indices, np.ones(len(nonzero_rows), np.float32)
        ).times(by_stride)


@dataclass(frozen=True)
class LatentSpace:
    """Right singular vectors of a passage matrix. ``rows`` maps excluded terms to all-zero row 0."""

    idf: np.ndarray
    rows: np.ndarray
    weighted_basis: np.ndarray
    singular_values: np.ndarray

    def project(self, passages: Passages) -> np.ndarray:
        return passages.times(self.rows, self.weighted_basis)


def randomised_svd(
    texts: DataFrame,
    terms: np.ndarray,
    idf: np.ndarray,
    rank: int,
    power_iterations: int = 1,
    oversampling: int = 16,
    seed: int = 0,
    guide: DataFrame | None = None,
) -> LatentSpace:
    """Compute the leading singular vectors of the passage matrix ``A`` of ``texts``.

    Each passage is scaled by its text's ``weight``. ``A`` is restricted to the columns ``terms``
    and is never materialised. In each pass the tasks apply ``A'A`` to a tall-and-skinny matrix,
    which is randomly initialised and orthonormalised between passes (Halko, Martinsson and Tropp,
    "Finding structure with randomness", 2011).

    If ``guide``, a DataFrame with the same schema as ``texts``, is given, the power iterations run
    on its passages instead. ``texts`` is then scanned only once, in the final pass, from which the
    vectors are recovered by the Nystrom method.
    """
    terms = np.union1d(terms, [0]).astype(int)
    term_to_row = np.zeros(NUM_TERM_BUCKETS, np.int32)
    term_to_row[terms] = np.arange(len(terms))
    term_idf = idf[terms, None]

    def apply_gram_matrix(df: DataFrame, dense: np.ndarray) -> np.ndarray:
        operands = idf, term_to_row, (term_idf * dense).astype(np.float32)
        operands_bc = texts.sparkSession.sparkContext.broadcast(operands)
        total = _sum_over_partitions(
            df, lambda b: _partial_gram_matrix(b, *operands_bc.value), dense.size
        )
        operands_bc.destroy()
        return term_idf * total.reshape(dense.shape)

    sketch_size = min(rank + oversampling, len(terms))
    basis = np.random.default_rng(seed).normal(size=(len(terms), sketch_size))
    for _ in range(power_iterations + 1):
        sketch = apply_gram_matrix(texts if guide is None else guide, basis)
        basis = np.linalg.qr(sketch + _GUIDE_SHIFT * basis).Q
    sketch = apply_gram_matrix(texts, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    noise_floor = max(_NOISE_THRESHOLD * eigenvalues[-1], np.finfo(float).tiny)
    nystrom_factor = (
        sketch @ eigenvectors / np.sqrt(np.maximum(eigenvalues, noise_floor))
    )
    vectors, singular_values, _ = np.linalg.svd(nystrom_factor, full_matrices=False)
    weighted_basis = np.ascontiguousarray(term_idf * vectors[:, :rank], np.float32)
    return LatentSpace(idf, term_to_row, weighted_basis, singular_values[:rank])


def _partial_gram_matrix(
    batches: Batches, idf: np.ndarray, term_to_row: np.ndarray, weighted: np.ndarray
) -> np.ndarray:
    total = np.zeros(weighted.shape)
    for batch in rebatch_by_bytes(batches):
        passages = Passages.of(plain_words(batch["text"]), idf)
        squared_weights = np.square(batch["weight"].to_numpy())[passages.text, None]
        passages.add_transposed_times(
            term_to_row, squared_weights * passages.times(term_to_row, weighted), total
        )
    return total


def _sum_over_partitions(
    df: DataFrame, partition_fn: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the per-partition arrays from ``partition_fn``, using one tree aggregation per slice."""
    schema = "slice int, part long, numbers binary"

    def compute_slices(batches: Batches) -> Iterator[Columns]:
        if (values := partition_fn(batches).ravel()).any():
            slices = [
                part.tobytes()
                for part in np.array_split(values.astype("<f4"), _NUM_SLICES)
            ]
            yield {"slice": range(_NUM_SLICES), "numbers": slices}

    def sum_slices(group: pa.Table) -> Iterator[Columns]:
        (group_key,) = group.select(["slice", "part"]).slice(0, 1).to_pylist()
        slices = [
            np.frombuffer(payload.as_buffer(), "<f4") for payload in group["numbers"]
        ]
        total = np.sum(slices, axis=0, dtype=float).astype("<f4").tobytes()
        yield {
            "slice": [group_key["slice"]],
            "part": [group_key["part"]],
            "numbers": [total],
        }

    sums = map_batches(df, compute_slices, "slice int, numbers binary")
    sums = sums.withColumn("part", F.spark_partition_id())
    num_parts = df.rdd.getNumPartitions()
    while num_parts > 1:
        regrouped = sums.withColumn(
            "part", F.floor(F.col("part") / _AGGREGATION_FAN_IN)
        )
        sums = map_groups(regrouped, ["slice", "part"], sum_slices, schema)
        num_parts = -(-num_parts // _AGGREGATION_FAN_IN)
    total = np.zeros(size)
    for slice_idx, payload in sums.select("slice", "numbers").collect():
        np.array_split(total, _NUM_SLICES)[slice_idx] += np.frombuffer(payload, "<f4")
    return total
