"""Versioned model storage and promotion."""

from functools import lru_cache

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    IDFModel,
    StringIndexerModel,
    Tokenizer,
)
from pyspark.sql import SparkSession

from topicloom.model.sharded_model import SHARD_ROW_SCHEMA, ShardedTopicModel
from topicloom.model.topic_model import TopicModel, build_feature_stages, get_stage
from topicloom.sources.storage import Storage, join
from topicloom.sources.versions import Version, VersionedFolder

_PIPELINE, _SHARDS = "pipeline", "shards"
# Marker file for a fully written model version, even if it is never promoted.
_SAVED = "_SAVED"


class ModelStore:
    """A folder of versioned models. The most recently promoted version is the active one."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, folder)

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def require_vacant(self) -> None:
        """Raise an error if the folder already contains a model."""
        self._versions.require_vacant()

    def in_service(self) -> Version:
        """Return the active version, which is used for scoring."""
        return self._versions.current()

    def last_saved(self) -> Version:
        """Return the latest fully written version, whether or not it was promoted."""
        for name in reversed(self._versions.version_names()):
            path = join(self._versions.path, name)
            if self._versions.storage.exists(join(path, _SAVED)):
                return Version(path)
        return self.in_service()

    def load(self, version: Version | None = None) -> TopicModel:
        """Load the given model version, defaulting to the active one."""
        return _load_cached_model(
            self._spark.sparkContext.applicationId, (version or self.in_service()).path
        )

    def load_pinned(self, pin_path: str) -> TopicModel:
        """Load the version named in ``pin_path``, pinning the active one if the file is missing."""
        storage = Storage(self._spark, pin_path)
        if not storage.exists(pin_path):
            storage.write_text(pin_path, self.in_service().name)
        return self.load(
            Version(join(self._versions.path, storage.read_text(pin_path)))
        )

    def save(self, model: TopicModel) -> None:
        """Save a model and promote it to the active version."""
        self.promote(self.save_candidate(model))

    def save_candidate(self, model: TopicModel) -> Version:
        """Save a model as a candidate without changing the active version."""
        with self._versions.draft() as version:
            model.pipeline.save(join(version.path, _PIPELINE))
            if isinstance(model, ShardedTopicModel):
                model.shard_rows(self._spark).write.parquet(join(version.path, _SHARDS))
            self._versions.storage.write_text(join(version.path, _SAVED), "")
        return version

    def promote(self, candidate: Version) -> None:
        """Activate the latest candidate, switching weights and labels atomically."""
        self._versions.commit(candidate)


def adopt_pipeline(pipeline: PipelineModel) -> TopicModel:
    """Convert a pipeline fitted with Spark ML's built-in estimators to a ``TopicModel``.

    It must consist of Tokenizer, optionally StopWordsRemover, CountVectorizer, IDF, StringIndexer
    and LogisticRegression. The result makes the same predictions without requiring a tag column,
    and takes its topic names from the pipeline's StringIndexer.
    """
    get_stage(pipeline, Tokenizer)
    feature_stages = build_feature_stages(
        get_stage(pipeline, CountVectorizerModel).vocabulary,
        get_stage(pipeline, IDFModel).idf.toArray(),
    )
    classifier = get_stage(pipeline, LogisticRegressionModel)
    return TopicModel.assemble(
        feature_stages, classifier, get_stage(pipeline, StringIndexerModel).labels
    )


@lru_cache(maxsize=4)
def _load_cached_model(application_id: str, path: str) -> TopicModel:
    """Load a model. Cached per Spark application, as saved versions are immutable."""
    pipeline = PipelineModel.load(join(path, _PIPELINE))
    if any(isinstance(stage, LogisticRegressionModel) for stage in pipeline.stages):
        return TopicModel(pipeline)
    shards_df = (
        SparkSession.active().read.schema(SHARD_ROW_SCHEMA).parquet(join(path, _SHARDS))
    )
    return ShardedTopicModel.of_rows(pipeline, shards_df)
