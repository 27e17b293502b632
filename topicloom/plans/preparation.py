"""Persisted training inputs: the question checkpoint, the vocabulary and the label index."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from topicloom.model.fitting import prepare_examples
from topicloom.model.settings import DEFAULT_SETTINGS, ModelSettings
from topicloom.operators.distribution import repartition_if_needed
from topicloom.operators.examples import examples_from_questions
from topicloom.operators.features import fit_vocabulary
from topicloom.operators.labels import build_label_index
from topicloom.operators.prepare import (
    question_tags,
    training_documents,
    training_questions,
    training_rows,
)
from topicloom.sources.parquet import read_lookup, read_parquet, write_parquet
from topicloom.sources.tables import Tables, load_stop_words
from topicloom.sources.versions import VersionedFolder

_CHECKPOINT_SCHEMA = "id bigint, text string, tag string"
_VOCABULARY_SCHEMA = (
    "term string, term_index int, term_count bigint, doc_freq bigint, idf double"
)
_LABELS_SCHEMA = "tag string, tag_rows bigint, label int"


@dataclass(frozen=True)
class Checkpoint:
    """The ``id, text, tag`` rows and row count of a completed checkpoint."""

    rows: DataFrame
    row_count: int

    def release(self) -> None:
        """Unpersist the cached rows. They can still be read from the checkpoint files."""
        self.rows.unpersist()

    def __str__(self) -> str:
        return f"{self.row_count:,} rows"


def checkpoint_question_tags(
    spark: SparkSession,
    staging: str,
    checkpoint: str,
    *,
    rebuild: bool = False,
    cache: bool = True,
) -> Checkpoint:
    """Write a training checkpoint with one row per question and tag, with markup stripped.

    A completed checkpoint is reused without reading the posts, unless ``rebuild`` is set.
    With ``cache``, the count also caches the rows until they are released, spilling to executor
    disk if they don't fit in memory.
    """
    folder = VersionedFolder(spark, checkpoint)
    if rebuild or folder.latest() is None:
        tables = Tables(spark, staging)
        write_parquet(
            question_tags(repartition_if_needed(tables.posts()), tables.post_types()),
            checkpoint,
        )
    checkpoint_df = read_checkpoint(spark, checkpoint)
    if cache:
        checkpoint_df.cache()
    return Checkpoint(checkpoint_df, checkpoint_df.count())


def read_checkpoint(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the rows written by ``checkpoint_question_tags``."""
    return read_parquet(spark, checkpoint, _CHECKPOINT_SCHEMA)


def staged_training_rows(spark: SparkSession, staging: str) -> DataFrame:
    """Build the ``id, text, tag`` training rows from the staged posts."""
    tables = Tables(spark, staging)
    return training_rows(repartition_if_needed(tables.posts()), tables.post_types())


def staged_examples(
    spark: SparkSession, staging: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build and materialize training examples from the staged posts."""
    tables = Tables(spark, staging)
    questions_df = training_questions(
        repartition_if_needed(tables.posts()), tables.post_types()
    )
    return prepare_examples(examples_from_questions(questions_df), settings)


def staged_vocabulary(
    spark: SparkSession,
    staging: str,
    stop_words: str | None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the vocabulary on all training rows of the staged posts."""
    tables = Tables(spark, staging)
    return fit_vocabulary(
        training_documents(repartition_if_needed(tables.posts()), tables.post_types()),
        load_stop_words(spark, stop_words),
        settings.vocabulary_size,
        settings.min_doc_freq,
    )


def save_vocabulary(
    spark: SparkSession,
    staging: str,
    vocabulary: str,
    *,
    stop_words: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> None:
    """Fit the vocabulary and its IDF weights on the staged posts, and save them."""
    write_parquet(staged_vocabulary(spark, staging, stop_words, settings), vocabulary)


def load_vocabulary(spark: SparkSession, vocabulary: str) -> DataFrame:
    """Load the terms and weights written by ``save_vocabulary``."""
    return read_lookup(spark, vocabulary, _VOCABULARY_SCHEMA)


def save_labels(spark: SparkSession, staging: str, labels: str) -> None:
    """Index the tags of the staged posts by descending frequency, and save the label index."""
    tables = Tables(spark, staging)
    write_parquet(
        build_label_index(training_rows(tables.posts(), tables.post_types())), labels
    )


def load_labels(spark: SparkSession, labels: str) -> DataFrame:
    """Load a saved label index as ``tag, tag_rows, label``."""
    return read_lookup(spark, labels, _LABELS_SCHEMA)
