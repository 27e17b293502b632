"""Multinomial logistic regression for models too large to optimise in a single process.

Questions are shuffled into instance blocks (``parts``) and labels are split into shards, both of
bounded size. The optimiser works per shard. Sparse multiplication is more efficient on wide
matrices, so for that step shards are concatenated into column bands, also of bounded size.

Classes are coupled only through the softmax denominator, one scalar per question. A single pass
over the blocks computes the denominators, the loss and the first band's gradient. The remaining
bands compute their gradients from the stored denominators. No task returns a model-sized result.

Blocks, weights and gradients are written to shared storage, so they survive executor loss. An
iteration's files are deleted as soon as it is evicted from the optimiser's history.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.model.lbfgs import Point, minimise, latest_basis_indices
from topicloom.model.settings import ModelSettings
from topicloom.model.sparse import SparseRows
from topicloom.model.topic_model import FEATURES_COL
from topicloom.sources.array_files import read_arrays, write_arrays
from topicloom.sources.scratch import get_application_folder
from topicloom.sources.storage import Storage, join, generate_unique_name
from topicloom.sources.task_files import ship_library

# (Minimum efficient, maximum) number of feature values per block-writing task, and of labels per
# shard.
PART_VALUES = (200_000, 4_000_000)
SHARD_LABELS = (16, 64)
# Maximum bytes of weights per band, and approximate maximum number of margins per block and band.
BAND_BYTES = 2**28
MARGINS_PER_BLOCK = 2**22
# Above this size in bytes, bands are concatenated once into a shared file instead of in every task.
PRIVATE_BAND_BYTES = 2**26
# Maximum number of blocks over which one task accumulates a band's gradient.
BLOCKS_PER_GRADIENT = 256

# Dense multiplication is faster for terms that occur in this fraction of a block's questions.
_DENSITY_THRESHOLD = 0.04
# Compute the softmax in chunks of this many margins so they stay in the CPU cache.
_CACHED_MARGINS = 2**16
# Tolerances below this require double precision.
_SINGLE_PRECISION_TOLERANCE = 1e-6
# Build the optimiser's basis in chunks of this many weights.
_BASIS_COLUMNS = 2**13


def fit_sharded_model(
    questions: DataFrame,
    num_terms: int,
    tag_counts: dict[str, int],
    settings: ModelSettings,
) -> tuple[list[str], list[float]]:
    """Fit a model on ``id, FEATURES_COL, labels``, given each tag's row count in label order.

    Returns the shard file paths expected by ``ShardedTopicModel``, and the loss history.
    """
    spark = questions.sparkSession
    ship_library(spark)
    num_cores = spark.sparkContext.defaultParallelism
    storage = Storage(spark, get_application_folder(spark))
    app_folder = storage.qualified(get_application_folder(spark))
    vectors = questions.select(
        "id", F.unwrap_udt(FEATURES_COL).alias("vector"), "labels"
    )
    label_counts = np.array(list(tag_counts.values()), float)
    sums_of_squares, num_values = _compute_sums_of_squares(vectors, num_terms)
    # Precondition by dividing each feature by its typical magnitude, so all terms converge evenly.
    curvature = sums_of_squares / label_counts.sum() + settings.penalty
    scales = np.append(np.where(curvature > 0, curvature, 1) ** -0.5, 1)
    dtype = (
        np.float64 if settings.tolerance < _SINGLE_PRECISION_TOLERANCE else np.float32
    )
    num_shards = _choose_num_splits(len(label_counts), SHARD_LABELS, num_cores)
    bounds = _compute_split_bounds(len(label_counts), num_shards)
    bytes_per_label = len(scales) * np.dtype(dtype).itemsize
    shards_per_band = max(
        BAND_BYTES // (math.ceil(len(label_counts) / num_shards) * bytes_per_label), 1
    )
    bands = _compute_split_bounds(num_shards, math.ceil(num_shards / shards_per_band))
    block_size = math.ceil(MARGINS_PER_BLOCK / bounds[bands[1]])
    partitioned = vectors.repartition(
        _choose_num_splits(num_values + vectors.count(), PART_VALUES, num_cores), "id"
    )

    with storage.temporary_folder(app_folder) as folder:
        problem = _ShardedProblem(
            parts=_write_blocks(
                partitioned, list(tag_counts), scales, dtype, block_size, folder
            ),
            bounds=bounds,
            bands=bands,
            sizes=label_counts,
            penalties=np.append(settings.penalty * scales[:-1] ** 2, 0).astype(dtype),
            shares_bands=len(label_counts) * bytes_per_label > PRIVATE_BAND_BYTES,
        )
        objective = _DistributedObjective(spark, problem, folder)
        solution, losses = minimise(
            objective, settings.max_iterations, settings.tolerance
        )
        output_dir = join(app_folder, generate_unique_name("shards"))
        return (
            objective.by_shard(problem.export, solution.folder, scales, output_dir),
            losses,
        )


class _InstanceBlock(NamedTuple):
    """Features for a block of questions, with labels as ``(question, label, copies)`` arrays.

    The ``common`` terms are stored as the columns of ``dense``; all other terms are sparse.
    """

    by_question: SparseRows
    by_term: SparseRows
    common: np.ndarray
    dense: np.ndarray
    question: np.ndarray
    label: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(cls, rows: SparseRows, num_features: int, *labels: np.ndarray) -> Self:
        common, dense, sparse = rows.split(_DENSITY_THRESHOLD)
        return cls(sparse, sparse.transposed(num_features), common, dense, *labels)

    @classmethod
    def read(cls, location: str) -> Self:
        arrays = read_arrays(location)
        return cls(SparseRows(*arrays[:4]), SparseRows(*arrays[4:8]), *arrays[8:])

    def write(self, location: str) -> None:
        write_arrays(location, [*self.by_question, *self.by_term, *self[2:]])

    def margins(self, weights: np.ndarray) -> np.ndarray:
        margins = self.dense @ weights[self.common]
        self.by_question.add_product(weights, margins)
        return margins

    def add_gradient(self, residuals: np.ndarray, gradient: np.ndarray) -> None:
        gradient[self.common] += self.dense.T @ residuals
        self.by_term.add_product(residuals, gradient)

    def labels_within(
        self, first: int, end: int
    ) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """Return the margin matrix indices and ``copies`` of the labels in ``[first, end)``."""
        in_band = (self.label >= first) & (self.label < end)
        return (self.question[in_band], self.label[in_band] - first), self.copies[
            in_band
        ]


@dataclass(frozen=True)
class _ShardedProblem:
    """Executor-side task logic. A shard has one column per label, with intercepts in the last row.

    ``bounds`` splits labels into shards, and ``bands`` groups shards into bands. ``point_dir``
    holds an iterate's weights and gradient; ``work_dir`` holds that gradient's intermediate files.
    """

    parts: list[str]
    bounds: list[int]
    bands: list[int]
    sizes: np.ndarray
    penalties: np.ndarray
    shares_bands: bool

    def start(self, point_dir: str, shard: int) -> None:
        """Write initial weights that predict the class priors."""
        first, end = self.bounds[shard : shard + 2]
        weights = np.zeros((len(self.penalties), end - first), self.penalties.dtype)
        weights[-1] = np.log(self.sizes[first:end]) - np.log(self.sizes).mean()
        _write_array(point_dir, "weights", shard, weights)

    def move(
        self, path: list[str], coefficients: np.ndarray, point_dir: str, shard: int
    ) -> float:
        """Apply a step, write the updated weights and return their L2 penalty."""
        prev_weights = _read(path[-1], "weights", shard)
        factors = coefficients.astype(prev_weights.dtype)
        step = np.concatenate(
            [factors @ basis for basis in _iter_basis_chunks(path, shard)]
        )
        weights = prev_weights + step.reshape(prev_weights.shape)
        _write_array(point_dir, "weights", shard, weights)
        return self.penalties @ np.square(weights).sum(axis=1, dtype=float) / 2

    def store_band(self, point_dir: str, work_dir: str, band: int) -> None:
        _write_array(work_dir, "band", band, self._joined(point_dir, band))

    def log_loss(
        self, point_dir: str, work_dir: str, num_groups: int, group: int
    ) -> float:
        """Return a block group's contribution to the mean log loss; write its first-band gradient.

        If there are more bands, also write the offsets that convert margins to expected counts.
        """
        first_band, *other_bands = (
            self._band(point_dir, work_dir, band) for band in range(len(self.bands) - 1)
        )
        gradient = np.zeros(first_band.shape, first_band.dtype)
        loss = 0.0
        for block_idx in range(group, len(self.parts), num_groups):
            part = _InstanceBlock.read(self.parts[block_idx])
            other_logsumexp = np.full(len(part.dense), -np.inf)
            for band, weights in enumerate(other_bands, 1):
                margins = part.margins(weights)
                indices, copies = self._labels(part, band)
                loss -= copies @ margins[indices]
                other_logsumexp = np.logaddexp(
                    other_logsumexp, _log_sum_exp(margins)[1]
                )
            residuals = part.margins(first_band)
            rows = np.bincount(part.question, part.copies)
            indices, copies = self._labels(part, 0)
            loss -= copies @ residuals[indices]
            log_denoms = _margins_to_expected_counts(residuals, rows, other_logsumexp)
            loss += rows @ log_denoms
            residuals[indices] -= copies
            part.add_gradient(residuals, gradient)
            if other_bands:
                _write_array(
                    work_dir,
                    "offsets",
                    block_idx,
                    (log_denoms - np.log(rows)).astype(first_band.dtype),
                )
        self._store_by_shard(work_dir, group, 0, gradient)
        return loss / self.sizes.sum()

    def store_sum(
        self, point_dir: str, work_dir: str, num_groups: int, tile: tuple[int, int]
    ) -> None:
        """Write a block group's partial gradient for a band other than the first."""
        group, band = tile
        weights = self._band(point_dir, work_dir, band)
        gradient = np.zeros(weights.shape, weights.dtype)
        for block_idx in range(group, len(self.parts), num_groups):
            part = _InstanceBlock.read(self.parts[block_idx])
            residuals = _shifted_exp_in_place(
                part.margins(weights), _read(work_dir, "offsets", block_idx)
            )
            indices, copies = self._labels(part, band)
            residuals[indices] -= copies
            part.add_gradient(residuals, gradient)
        self._store_by_shard(work_dir, group, band, gradient)

    def differentiate(
        self,
        path: list[str],
        work_dir: str,
        num_groups: int,
        num_later_groups: int,
        shard: int,
    ) -> np.ndarray:
        """Write a shard's gradient and return its contribution to the new basis inner products."""
        gradient = _read(work_dir, "sum-0", shard).copy()
        for group in range(
            1, num_groups if shard < self.bands[1] else num_later_groups
        ):
            gradient += _read(work_dir, f"sum-{group}", shard)
        gradient /= float(self.sizes.sum())
        gradient += self.penalties[:, None] * _read(path[-1], "weights", shard)
        _write_array(path[-1], "gradient", shard, gradient)
        return sum(map(_latest_inner_products, _iter_basis_chunks(path, shard)))

    def export(
        self, point_dir: str, scales: np.ndarray, output_dir: str, shard: int
    ) -> str:
        """Write a shard's weights in the original feature scale and return the file path."""
        return _write_array(
            output_dir,
            "weights",
            shard,
            scales[:, None] * _read(point_dir, "weights", shard),
        )

    def _band(self, point_dir: str, work_dir: str, band: int) -> np.ndarray:
        return (
            _read(work_dir, "band", band)
            if self.shares_bands
            else self._joined(point_dir, band)
        )

    def _joined(self, point_dir: str, band: int) -> np.ndarray:
        return np.hstack(
            [_read(point_dir, "weights", shard) for shard in self._shards(band)]
        )

    def _shards(self, band: int) -> range:
        return range(*self.bands[band : band + 2])

    def _labels(
        self, part: _InstanceBlock, band: int
    ) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        shards = self._shards(band)
        return part.labels_within(self.bounds[shards.start], self.bounds[shards.stop])

    def _store_by_shard(
        self, work_dir: str, group: int, band: int, gradient: np.ndarray
    ) -> None:
        for shard in self._shards(band):
            first, end = np.subtract(
                self.bounds[shard : shard + 2], self.bounds[self.bands[band]]
            )
            _write_array(work_dir, f"sum-{group}", shard, gradient[:, first:end])


class _DistributedObjective:
    """An ``lbfgs.Objective`` that runs each step of a sharded problem as a Spark job."""

    def __init__(self, spark: SparkSession, problem: _ShardedProblem, folder: str):
        self.precision = float(np.finfo(problem.penalties.dtype).eps)
        self._context = spark.sparkContext
        self._problem = problem
        self._new_folder = partial(Storage(spark, folder).temporary_folder, folder)
        self._held: dict[str, ExitStack] = {}
        self._work: dict[str, str] = {}
        self._shards = range(len(problem.bounds) - 1)
        self._bands = range(len(problem.bands) - 1)
        self._groups = self._group_count(1)
        self._later_groups = self._group_count(max(len(self._bands) - 1, 1))

    def start(self) -> Point:
        folder = self._hold()
        self.by_shard(self._problem.start, folder)
        return self._point(folder, 0.0)

    def differentiate(self, path: Sequence[Point]) -> np.ndarray:
        folders = [point.folder for point in path]
        num_later_groups = self._later_groups
        work_dir = self._work.pop(folders[-1])
        if tiles := list(product(range(num_later_groups), self._bands[1:])):
            self._run(
                partial(
                    self._problem.store_sum, folders[-1], work_dir, num_later_groups
                ),
                tiles,
            )
        inner_products = self.by_shard(
            self._problem.differentiate,
            folders,
            work_dir,
            self._groups,
            num_later_groups,
        )
        self._held.pop(work_dir).close()
        return sum(inner_products)

    def move(self, path: Sequence[Point], coefficients: np.ndarray) -> Point:
        folders = [point.folder for point in path]
        folder = self._hold()
        penalties = self.by_shard(self._problem.move, folders, coefficients, folder)
        return self._point(folder, sum(penalties))

    def release(self, point: Point) -> None:
        self._held.pop(point.folder).close()
        if work_dir := self._work.pop(point.folder, None):
            self._held.pop(work_dir).close()

    def by_shard(self, task: Callable, *args) -> list:
        return self._run(partial(task, *args), self._shards)

    def _group_count(self, bands: int) -> int:
        """Return the number of block groups needed to use all cores on ``bands`` band gradients."""
        num_blocks = len(self._problem.parts)
        parallelism = min(self._context.defaultParallelism // bands, num_blocks)
        return max(parallelism, math.ceil(num_blocks / BLOCKS_PER_GRADIENT))

    def _hold(self) -> str:
        stack = ExitStack()
        folder = stack.enter_context(self._new_folder())
        self._held[folder] = stack
        return folder

    def _point(self, folder: str, penalty: float) -> Point:
        problem, num_groups = self._problem, self._groups
        work_dir = self._work[folder] = self._hold()
        if problem.shares_bands:
            self._run(partial(problem.store_band, folder, work_dir), self._bands)
        group_losses = self._run(
            partial(problem.log_loss, folder, work_dir, num_groups), range(num_groups)
        )
        return Point(folder, float(sum(group_losses) + penalty))

    def _run(self, task: Callable, items: Sequence) -> list:
        return self._context.parallelize(items, len(items)).map(task).collect()


def _compute_sums_of_squares(
    vectors: DataFrame, num_terms: int
) -> tuple[np.ndarray, int]:
    """Return each feature's sum of squares over the training rows, and the stored value count."""
    row_count = F.aggregate("labels.copies", F.lit(0.0), lambda acc, x: acc + x)
    entries = vectors.select(row_count.alias("rows"), "vector.*").select(
        "rows", F.inline(F.arrays_zip("indices", "values"))
    )
    weighted_square = F.col("rows") * F.col("values") * F.col("values")
    stats = (
        entries.groupBy("indices").agg(F.sum(weighted_square), F.count("*")).toArrow()
    )
    term_indices, sums, counts = (column.to_numpy() for column in stats.columns)
    # Round to float32 so that summation order does not affect the fit.
    return np.bincount(term_indices, sums.astype(np.float32), num_terms), int(
        counts.sum()
    )


def _write_blocks(
    vectors: DataFrame,
    tags: list[str],
    scales: np.ndarray,
    dtype: type,
    size: int,
    folder: str,
) -> list[str]:
    """Sort each partition and write it as evenly sized blocks of at most ``size`` questions.

    The order is deterministic and groups questions by tags, as shared terms make blocks denser.
    """

    def write_block(table: pa.Table) -> str:
        rows = SparseRows.of_vectors(table["vector"].combine_chunks(), len(scales) - 1)
        rows = rows._replace(values=(rows.values * scales[rows.columns]).astype(dtype))
        labels = table["labels"].combine_chunks()
        flat_labels = labels.flatten()
        location = join(folder, generate_unique_name("part"))
        _InstanceBlock.of(
            rows,
            len(scales),
            labels.value_parent_indices().to_numpy(),
            pc.index_in(flat_labels.field("tag"), pa.array(tags)).to_numpy(),
            flat_labels.field("copies").to_numpy().astype(float),
        ).write(location)
        return location

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := list(filter(len, batches)):
            table = pa.Table.from_batches(non_empty_batches)
            ranges = pairwise(
                _compute_split_bounds(len(table), math.ceil(len(table) / size))
            )
            yield pa.record_batch(
                {"location": [write_block(table[start:end]) for start, end in ranges]}
            )

    sorted_vectors = vectors.sortWithinPartitions(F.col("labels.tag"), "id")
    locations = sorted_vectors.mapInArrow(write_partition, "location string")
    return [row.location for row in locations.collect()]


def _choose_num_splits(total: int, size_limits: tuple[int, int], num_cores: int) -> int:
    """Choose a split count: up to one per core, with extra task waves to avoid oversized splits."""
    min_size, max_size = size_limits
    return min(
        max(total // min_size, 1), num_cores * math.ceil(total / (max_size * num_cores))
    )


def _compute_split_bounds(total: int, num_splits: int) -> list[int]:
    """Return the start offsets of nearly equal splits, followed by the final end offset."""
    return [total * n // num_splits for n in range(num_splits + 1)]


def _iter_basis_chunks(path: list[str], shard: int) -> Iterator[np.ndarray]:
    """Yield column chunks of a shard's basis: steps, gradient differences and latest gradient."""
    weights, gradients = (
        [_read(folder, name, shard).ravel() for folder in path]
        for name in ("weights", "gradient")
    )
    pairs = [*pairwise(weights), *pairwise(gradients)]
    for start in range(0, len(weights[0]), _BASIS_COLUMNS):
        chunk = slice(start, start + _BASIS_COLUMNS)
        basis = np.empty((len(pairs) + 1, len(weights[0][chunk])), weights[0].dtype)
        for row, (previous, current) in zip(basis, pairs):
            np.subtract(current[chunk], previous[chunk], out=row)
        basis[-1] = gradients[-1][chunk]
        yield basis


def _latest_inner_products(basis: np.ndarray) -> np.ndarray:
    return np.array(
        [basis @ basis[row] for row in latest_basis_indices(len(basis))], float
    )


def _margins_to_expected_counts(
    margins: np.ndarray, rows: np.ndarray, other_logsumexp: np.ndarray
) -> np.ndarray:
    """Overwrite margins with softmax probabilities times ``rows``; return the log denominators.

    ``other_logsumexp`` is the log-sum-exp of the margins of all labels outside this band.
    """
    log_denoms = np.empty(len(margins))
    chunk_size = math.ceil(_CACHED_MARGINS / margins.shape[1])
    for start in range(0, len(margins), chunk_size):
        chunk = slice(start, start + chunk_size)
        row_max, band_logsumexp = _log_sum_exp(margins[chunk])
        log_denoms[chunk] = np.logaddexp(other_logsumexp[chunk], band_logsumexp)
        factors = rows[chunk] * np.exp(row_max - log_denoms[chunk])
        margins[chunk] *= factors.astype(margins.dtype)[:, None]
    return log_denoms


def _log_sum_exp(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's max and log-sum-exp, overwriting margins with ``exp(margins - max)``."""
    row_max = margins.max(axis=1)
    exp_sums = _shifted_exp_in_place(margins, row_max) @ np.ones(
        margins.shape[1], margins.dtype
    )
    return row_max, row_max + np.log(exp_sums, dtype=float)


def _shifted_exp_in_place(margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute ``exp(margins - offsets)`` in place, floored at eps**2 to avoid slow subnormals."""
    margins -= offsets[:, None]
    np.maximum(margins, 2 * np.log(np.finfo(margins.dtype).eps), out=margins)
    return np.exp(margins, out=margins)


def _read(folder: str, name: str, number: int) -> np.ndarray:
    return read_arrays(join(folder, f"{name}-{number}"))[0]


def _write_array(folder: str, name: str, number: int, array: np.ndarray) -> str:
    write_arrays(location := join(folder, f"{name}-{number}"), [array])
    return location
