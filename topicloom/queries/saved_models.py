"""Saved models shared by all queries over the same data directory.

Scoring queries must be consistent with each other, so they all load the same model. It is trained
on first use and cached for the lifetime of the application.
"""

import hashlib
import threading
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from topicloom.model.settings import PENALISED_SETTINGS, DEFAULT_SETTINGS, ModelSettings
from topicloom.model.store import ModelStore
from topicloom.model.topic_model import TopicModel
from topicloom.plans.training import (
    retrain_and_promote,
    train_on_all_rows,
    train_topic_model,
)
from topicloom.sources.scratch import get_application_folder
from topicloom.sources.storage import Storage, join
from topicloom.sources.tables import resolve_table_path

_TRAINING_TABLES = ("posts", "posttypes", "stop_words")
_training_lock = threading.RLock()


@dataclass(frozen=True)
class SavedModel:
    """A model definition: its training job, settings and input tables."""

    name: str
    job: Callable[..., DataFrame]
    settings: ModelSettings
    tables: tuple[str, ...] = _TRAINING_TABLES

    def train(self, spark: SparkSession, data: str) -> DataFrame:
        """Train and save the model, and return the training job's result."""
        with _training_lock:
            return self.job(
                spark,
                data,
                self._folder(spark, data),
                stop_words=resolve_table_path(data, "stop_words"),
                replace=True,
                settings=self.settings,
            )

    def location(self, spark: SparkSession, data: str) -> str:
        """Return the model's path, training the model first if it doesn't exist."""
        model_path = self._folder(spark, data)
        with _training_lock:
            if not ModelStore(spark, model_path).exists():
                self.train(spark, data)
        return model_path

    def load(self, spark: SparkSession, data: str) -> TopicModel:
        return ModelStore(spark, self.location(spark, data)).load()

    def _folder(self, spark: SparkSession, data: str) -> str:
        """Return a path keyed by a fingerprint of the input tables, so new data gets a new model."""
        storage = Storage(spark, data)
        paths = [resolve_table_path(data, table) for table in self.tables]
        table_metadata = [
            (path, storage.size(path), storage.modified_at(path)) for path in paths
        ]
        digest = hashlib.sha256(repr(table_metadata).encode()).hexdigest()
        return join(get_application_folder(spark), f"{self.name}-{digest}")


def _retrain_model_copy(
    spark: SparkSession, data: str, model: str, *, replace: bool, **options: Any
) -> DataFrame:
    """Run champion/challenger retraining in a separate store to leave the scoring model intact."""
    store = ModelStore(spark, model)
    if not replace:
        store.require_vacant()
    store.save(TOPIC_MODEL.load(spark, data))
    return retrain_and_promote(
        spark, data, resolve_table_path(data, "daily_posts"), model, **options
    )


TOPIC_MODEL = SavedModel("topic-model", train_topic_model, DEFAULT_SETTINGS)
PENALISED_MODEL = SavedModel("penalised-model", train_on_all_rows, PENALISED_SETTINGS)
RETRAINED_MODEL = SavedModel(
    "retrained-model",
    _retrain_model_copy,
    DEFAULT_SETTINGS,
    (*_TRAINING_TABLES, "daily_posts"),
)
