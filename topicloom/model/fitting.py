"""Topic model training. Each label's ``copies`` count is used as its instance weight."""

import math
from collections.abc import Collection
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from topicloom.model.settings import DEFAULT_SETTINGS, ModelSettings
from topicloom.model.sharded_fit import fit_sharded_model
from topicloom.model.sharded_model import ShardedTopicModel
from topicloom.model.topic_model import (
    FEATURES_COL,
    TEXT_COL,
    TopicModel,
    build_feature_stages,
)
from topicloom.operators.examples import (
    to_documents,
    explode_labels,
    filter_labelled,
    update_label_counts,
)
from topicloom.operators.features import (
    ALL_DOCUMENTS_SENTINEL,
    fit_vocabulary,
    with_term_stddev,
)
from topicloom.operators.labels import count_rows_per_tag, get_top_labels
from topicloom.session import heap_bytes
from topicloom.sources.scratch import materialize

# Spark ML optimises on the driver and transfers all weights to and from every task in each
# iteration. Models with more weights than this use sharded training instead.
MAX_UNSHARDED_WEIGHTS = 750_000
# Smaller models are also sharded if the total gradient size across all tasks exceeds this.
MAX_GRADIENT_VALUES = 2_000_000

# Spark ML stores the iteration count as a Java int.
_JAVA_MAX_INT = 2**31 - 1
# The optimiser stores ten steps and ten gradient differences, plus a few working copies.
_HEAP_BYTES_PER_COEFFICIENT = 8 * 28
# Fraction of the heap available to one fit, since several can run concurrently.
_HEAP_FRACTION = 0.15

# Each task returns a model-sized gradient in every iteration. A task needs roughly this many
# feature values per term for its computation to outweigh the transfer cost.
_MIN_TASK_VALUES_PER_TERM = 14
# Maximum number of feature values per task, at 12 bytes each.
_MAX_TASK_VALUES = 16_000_000
# Maximum number of gradients that one task sums during tree aggregation.
_GRADIENT_FAN_IN = 32


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches the iteration limit and ``must_converge`` is set."""


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its loss history: the initial loss, then one value per iteration."""

    model: TopicModel
    losses: list[float]


def prepare_examples(
    examples: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Materialise examples to avoid repeated text cleaning, then apply any ``top_tags`` filter."""
    materialized = materialize(examples, "examples")
    if settings.top_tags is None:
        return materialized
    top_tags = [
        row.tag
        for row in get_top_labels(
            explode_labels(materialized), settings.top_tags
        ).collect()
    ]
    labels = update_label_counts(lambda tag, copies: F.when(tag.isin(top_tags), copies))
    return filter_labelled(materialized.withColumn("labels", labels))


class TrainingSet:
    """Training examples, with a vocabulary, term weights and labels fitted only on them.

    Each question is vectorised once, and all fits reuse the materialised ``vectors``.
    """

    def __init__(
        self,
        examples: DataFrame,
        stop_words: Collection[str],
        settings: ModelSettings = DEFAULT_SETTINGS,
    ):
        terms = _collect_weighted_terms(examples, stop_words, settings)
        self._settings = settings
        self._tag_rows = _tag_rows(examples)
        self._labels = list(self._tag_rows)
        self._feature_count = max(len(terms), 1)
        # Spark requires at least one feature, even for an intercept-only model.
        self._features = build_feature_stages(
            [term.term for term in terms] or [ALL_DOCUMENTS_SENTINEL],
            [term.scale for term in terms] or [0.0],
        )
        self._tasks = _task_count(
            terms, examples.sparkSession.sparkContext.defaultParallelism
        )
        heap_limit = (
            _HEAP_FRACTION
            * heap_bytes(examples.sparkSession)
            / _HEAP_BYTES_PER_COEFFICIENT
        )
        max_weights = min(
            MAX_UNSHARDED_WEIGHTS, MAX_GRADIENT_VALUES / self._tasks, heap_limit
        )
        self._is_sharded = len(self._labels) * (self._feature_count + 1) > max_weights
        vectors = (
            PipelineModel(self._features)
            .transform(examples.withColumnRenamed("text", TEXT_COL))
            .select("id", FEATURES_COL, "labels")
        )
        # Partition and sort deterministically so input order cannot affect floating-point sums.
        # Sharded training does its own partitioning and sorting.
        if not self._is_sharded:
            vectors = vectors.repartition(self._tasks, "id").sortWithinPartitions("id")
        indexer = StringIndexerModel.from_labels(
            self._labels, inputCol="tag", outputCol="label"
        )
        self._questions = materialize(vectors, "vectors")
        self.vectors = indexer.transform(explode_labels(self._questions))

    def fit(self, penalty: float | None = None) -> FitResult:
        """Fit the classifier, optionally overriding the configured L2 penalty."""
        settings = (
            self._settings
            if penalty is None
            else replace(self._settings, penalty=penalty)
        )
        if self._is_sharded:
            return self._fit_in_shards(settings)
        return self._fit_with_spark_ml(settings)

    def _fit_in_shards(self, settings: ModelSettings) -> FitResult:
        questions = filter_labelled(self._questions)
        shards, losses = fit_sharded_model(
            questions, self._feature_count, self._tag_rows, settings
        )
        _check_convergence(len(losses) - 1, settings)
        return FitResult(
            ShardedTopicModel.of_shards(self._features, shards, self._labels), losses
        )

    def _fit_with_spark_ml(self, settings: ModelSettings) -> FitResult:
        max_iterations = settings.max_iterations
        classifier = LogisticRegression(
            family="multinomial",
            featuresCol=FEATURES_COL,
            weightCol="copies",
            regParam=settings.penalty,
            standardization=False,
            maxIter=_JAVA_MAX_INT if max_iterations is None else max_iterations,
            tol=settings.tolerance,
            aggregationDepth=max(2, math.ceil(math.log(self._tasks, _GRADIENT_FAN_IN))),
        ).fit(self.vectors)
        _check_convergence(classifier.summary.totalIterations, settings)
        # Drop consecutive duplicates: a failed line search repeats a loss but is not an iteration.
        losses = [loss for loss, _ in groupby(classifier.summary.objectiveHistory)]
        return FitResult(
            TopicModel.assemble(self._features, classifier, self._labels), losses
        )


def fit_topic_model(
    examples: DataFrame,
    stop_words: Collection[str],
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> TopicModel:
    """Fit the vocabulary, term weights, labels and classifier on ``examples``."""
    return TrainingSet(examples, stop_words, settings).fit().model


def _collect_weighted_terms(
    examples: DataFrame, stop_words: Collection[str], settings: ModelSettings
) -> list[Row]:
    """Collect terms with positive IDF and the ``scale`` that converts counts to feature values.

    Returns at most ``vocabulary_size`` rows. The other terms are 0 in every row, so dropping
    them makes the model several times smaller without affecting predictions.
    """
    documents = to_documents(examples)
    vocabulary = fit_vocabulary(
        documents, stop_words, settings.vocabulary_size, settings.min_doc_freq
    ).filter(F.col("idf") > 0)
    if settings.unit_variance:
        # Spark's scaling would treat ``copies`` as reliability weights, not frequency weights. IDF
        # cancels out here. A term with positive IDF is absent from some row, so its stddev is > 0.
        terms = with_term_stddev(vocabulary, documents).withColumn(
            "scale", 1 / F.col("deviation")
        )
    else:
        terms = vocabulary.withColumn("scale", F.col("idf"))
    return sorted(terms.collect(), key=lambda term: term.term_index)


def _tag_rows(examples: DataFrame) -> dict[str, int]:
    """Return the training row count for each tag, in label order."""
    counts = count_rows_per_tag(explode_labels(examples)).collect()
    if not counts:
        raise ValueError("There are no training rows to fit a model on")
    return dict(sorted(counts, key=lambda row: (-row.tag_rows, row.tag)))


def _check_convergence(iterations: int, settings: ModelSettings) -> None:
    if settings.must_converge and iterations == settings.max_iterations:
        raise NotConvergedError(
            f"The fit has not converged in {iterations:,} iterations"
        )


def _task_count(terms: list[Row], num_cores: int) -> int:
    """Choose a task count from the data size, exceeding one per core only to cap task size."""
    num_values = sum(term.doc_freq for term in terms)
    max_useful_tasks = num_values // (_MIN_TASK_VALUES_PER_TERM * max(len(terms), 1))
    return max(
        1, min(max_useful_tasks, num_cores), math.ceil(num_values / _MAX_TASK_VALUES)
    )
