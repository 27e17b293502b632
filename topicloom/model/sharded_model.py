"""A sharded topic model whose weights are loaded only on the executors."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.model.sparse import SparseRows
from topicloom.model.topic_model import (
    FEATURES_COL,
    TEXT_COL,
    TopicModel,
    build_label_stage,
)
from topicloom.operators.examples import explode_labels
from topicloom.sources.array_files import read_arrays, write_arrays
from topicloom.sources.scratch import new_scratch_path
from topicloom.sources.storage import Storage, join
from topicloom.sources.task_files import ship_library

SHARD_ROW_SCHEMA = "first_label int, term_index int, weights array<double>"

# Maximum number of margins a task holds in memory at once.
_MARGINS_PER_BATCH = 2**21
# Relative padding added to upper bounds; it exceeds the floating-point rounding error of a sum.
_ROUNDING_TOLERANCE = 1e-8


@dataclass(frozen=True)
class ShardedTopicModel(TopicModel):
    """A pipeline of feature and label stages, with the ``shards`` files replacing the classifier.

    Each shard is a weight matrix for a contiguous range of labels, with one column per label, one
    row per term and a final row of intercepts. Prediction needs no shuffle and supports streaming.
    """

    shards: tuple[str, ...]

    @classmethod
    def of_shards(
        cls,
        feature_stages: Sequence[Transformer],
        shards: Sequence[str],
        labels: Sequence[str],
    ) -> Self:
        return cls(
            PipelineModel([*feature_stages, build_label_stage(labels)]), tuple(shards)
        )

    @classmethod
    def of_rows(cls, pipeline: PipelineModel, rows: DataFrame) -> Self:
        """Rebuild a model from ``shard_rows`` output, using application-scoped scratch files."""
        spark = rows.sparkSession
        ship_library(spark)
        scratch_path = new_scratch_path(spark, "shards")
        folder = Storage(spark, scratch_path).qualified(scratch_path)

        def write_shard(shard: pa.Table) -> pa.Table:
            first_label = shard["first_label"][:1]
            weights = shard.sort_by("term_index")["weights"].combine_chunks().flatten()
            shard_path = join(folder, f"weights-{first_label[0]}")
            write_arrays(shard_path, [weights.to_numpy().reshape(len(shard), -1)])
            return pa.table({"first_label": first_label, "location": [shard_path]})

        files_df = rows.groupBy("first_label").applyInArrow(
            write_shard, "first_label int, location string"
        )
        return cls(pipeline, tuple(row.location for row in sorted(files_df.collect())))

    def shard_rows(self, spark: SparkSession) -> DataFrame:
        """Return ``weights`` per shard and ``term_index``; labels start at ``first_label``."""
        shards = self.shards

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matrices = _load_shard_matrices(shards)
            for shard_id in (
                shard_id for batch in batches for shard_id in batch["id"].to_pylist()
            ):
                first_label = sum(m.shape[1] for m in matrices[:shard_id])
                weights = matrices[shard_id]
                yield pa.record_batch(
                    {
                        "first_label": np.full(len(weights), first_label, np.int32),
                        "term_index": np.arange(len(weights), dtype=np.int32),
                        "weights": _to_list_array(
                            pa.array(weights.ravel()), weights.shape
                        ),
                    }
                )

        return spark.range(len(shards), numPartitions=len(shards)).mapInArrow(
            read_shards, SHARD_ROW_SCHEMA
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        shards = self.shards

        @F.arrow_udf("int")
        def predict_label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matrices = _load_shard_matrices(shards)
            max_weights = _get_max_term_weights(shards)
            chunk_size = max(
                _MARGINS_PER_BATCH // (len(matrices) + matrices[-1].shape[1]), 1
            )
            for vectors in batches:
                labels = np.empty(len(vectors), np.int32)
                for offset in range(0, len(vectors), chunk_size):
                    chunk = vectors.slice(offset, chunk_size)
                    labels[offset : offset + chunk_size] = _predict_labels(
                        chunk, matrices, max_weights
                    )
                yield pa.array(labels)

        label = predict_label(F.unwrap_udt(FEATURES_COL))
        predictions_df = (
            self._with_features(rows).withColumn("prediction", label).drop(FEATURES_COL)
        )
        return predictions_df.withColumn("topic", self._topic(F.col("prediction")))

    def suggest(self, rows: DataFrame, count: int) -> DataFrame:
        top_labels = F.posexplode(self._ranked(count)).alias("_rank", "_best")
        ranked_df = self._with_features(rows).select("*", top_labels)
        return ranked_df.select(
            *rows.columns,
            (F.col("_rank") + 1).alias("place"),
            self._topic(F.col("_best.label")).alias("topic"),
            "_best.probability",
        )

    def tag_probability(self, examples: DataFrame) -> DataFrame:
        shards = self.shards

        @F.arrow_udf("double")
        def predict_probability(vectors: pa.Array, labels: pa.Array) -> pa.Array:
            label_indices = labels.fill_null(-1).to_numpy()
            probs = np.empty(len(labels))
            for row_slice, margins in _margins(vectors, _load_shard_matrices(shards)):
                probs[row_slice] = _softmax(margins)[
                    np.arange(len(margins)), label_indices[row_slice]
                ]
            return pa.array(probs, mask=label_indices < 0)

        label = F.array_position(F.lit(self.labels), F.col("tag")).cast("int") - 1
        rows = explode_labels(self._with_features(examples))
        scored_df = rows.withColumn(
            "probability", predict_probability(F.unwrap_udt(FEATURES_COL), label)
        )
        return scored_df.drop(FEATURES_COL)

    def _with_features(self, rows: DataFrame) -> DataFrame:
        feature_pipeline = PipelineModel(self.pipeline.stages[:-1])
        features_df = feature_pipeline.transform(
            rows.withColumn(TEXT_COL, F.col("text"))
        )
        return features_df.drop(
            *set(features_df.columns) - {*rows.columns, FEATURES_COL}
        )

    def _topic(self, label: Column) -> Column:
        return F.get(F.lit(self.labels), label)

    def _ranked(self, count: int) -> Column:
        """Return the top ``label, probability`` pairs by margin; ties go to the lower label."""
        shards, count = self.shards, min(count, len(self.labels))

        @F.arrow_udf("array<struct<label: int, probability: double>>")
        def rank_labels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matrices = _load_shard_matrices(shards)
            for vectors in batches:
                labels = np.empty((len(vectors), count), np.int32)
                top_probs = np.empty(labels.shape)
                for row_slice, margins in _margins(vectors, matrices):
                    probs = _softmax(margins)
                    for rank in range(count):
                        labels[row_slice, rank] = best_labels = margins.argmax(axis=1)
                        margins[np.arange(len(best_labels)), best_labels] = -np.inf
                    top_probs[row_slice] = np.take_along_axis(
                        probs, labels[row_slice], axis=1
                    )
                fields = [labels.ravel(), top_probs.ravel()]
                structs = pa.StructArray.from_arrays(fields, ["label", "probability"])
                yield _to_list_array(structs, labels.shape)

        return rank_labels(F.unwrap_udt(FEATURES_COL))


def _load_shard_matrices(shards: Sequence[str]) -> list[np.ndarray]:
    return [read_arrays(shard_path)[0] for shard_path in shards]


@lru_cache(maxsize=2)
def _get_max_term_weights(shards: tuple[str, ...]) -> np.ndarray:
    """Return each term's maximum weight per shard. Cached per worker, as shards are immutable."""
    max_weights = np.column_stack(
        [weights.max(axis=1) for weights in _load_shard_matrices(shards)]
    )
    return max_weights + _ROUNDING_TOLERANCE * np.abs(max_weights)


def _predict_labels(
    vectors: pa.Array, matrices: list[np.ndarray], max_weights: np.ndarray
) -> np.ndarray:
    """Return the label with the highest margin for each vector; ties go to the lower label.

    Features are non-negative, so ``max_weights`` gives an upper bound on each shard's margins. A
    shard is multiplied only with the vectors whose bound reaches their best margin so far.
    """
    intercept_index = len(max_weights) - 1
    all_rows = SparseRows.of_vectors(vectors, intercept_index)
    best_margins = np.full(len(vectors), -np.inf)
    labels = np.zeros(len(vectors), np.int32)
    first_label = 0
    for weights, upper_bounds in zip(
        matrices, all_rows.times(max_weights).T, strict=True
    ):
        if len(candidates := np.flatnonzero(upper_bounds >= best_margins)):
            use_all_rows = len(candidates) == len(vectors)
            rows = (
                all_rows
                if use_all_rows
                else SparseRows.of_vectors(vectors.take(candidates), intercept_index)
            )
            margins = rows.times(weights)
            shard_max = margins.max(axis=1)
            is_better = shard_max > best_margins[candidates]
            best_margins[candidates[is_better]] = shard_max[is_better]
            labels[candidates[is_better]] = (
                first_label + margins.argmax(axis=1)[is_better]
            )
        first_label += weights.shape[1]
    return labels


def _margins(
    vectors: pa.Array, matrices: list[np.ndarray]
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and the margins of all labels for each chunk of vectors."""
    chunk_size = max(
        _MARGINS_PER_BATCH // sum(weights.shape[1] for weights in matrices), 1
    )
    for offset in range(0, len(vectors), chunk_size):
        rows = SparseRows.of_vectors(
            vectors.slice(offset, chunk_size), len(matrices[0]) - 1
        )
        yield slice(offset, offset + chunk_size), np.hstack(
            [rows.times(weights) for weights in matrices]
        )


def _softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def _to_list_array(values: pa.Array, shape: tuple[int, int]) -> pa.ListArray:
    count, length = shape
    return pa.ListArray.from_arrays(
        np.arange(count + 1, dtype=np.int32) * length, values
    )
