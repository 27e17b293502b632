"""A fitted topic model."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self, TypeVar

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    IndexToString,
    Tokenizer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.examples import explode_labels

# Internal pipeline columns start with an underscore to avoid collisions with input columns.
TEXT_COL = "_text"
FEATURES_COL = "_features"
_TOKENS, _COUNTS = "_tokens", "_counts"
_MARGINS = "_margins"
_PROBABILITIES = "_probabilities"
_PREDICTION, _TOPIC = "_prediction", "_topic"
_INTERNAL_COLUMNS = (
    TEXT_COL,
    _TOKENS,
    _COUNTS,
    FEATURES_COL,
    _MARGINS,
    _PROBABILITIES,
    _PREDICTION,
    _TOPIC,
)

Stage = TypeVar("Stage", bound=Transformer)


def build_feature_stages(
    terms: Sequence[str], scales: Sequence[float]
) -> list[Transformer]:
    """Build the stages that turn ``TEXT_COL`` into scaled term counts in ``FEATURES_COL``.

    No stop word removal is needed, because ``terms`` already excludes stop words.
    """
    return [
        Tokenizer(inputCol=TEXT_COL, outputCol=_TOKENS),
        _build_count_vectorizer(terms).setInputCol(_TOKENS).setOutputCol(_COUNTS),
        ElementwiseProduct(
            scalingVec=Vectors.dense(scales), inputCol=_COUNTS, outputCol=FEATURES_COL
        ),
    ]


def build_label_stage(labels: Sequence[str]) -> IndexToString:
    """Build the stage that maps label indices to tags, given the tags in index order."""
    return IndexToString(inputCol=_PREDICTION, outputCol=_TOPIC, labels=list(labels))


@dataclass(frozen=True)
class TopicModel:
    """A Spark ML pipeline that maps text to a topic name.

    The labels are its last stage, so they are always saved, loaded and promoted together with
    their weights. Prediction needs no shuffle and supports streaming.
    """

    pipeline: PipelineModel

    @classmethod
    def assemble(
        cls,
        feature_stages: Sequence[Transformer],
        classifier: LogisticRegressionModel,
        labels: Sequence[str],
    ) -> Self:
        """Chain ``build_feature_stages`` output, a classifier, and the tags in its class order."""
        classifier_stage = (
            classifier.copy()
            .setFeaturesCol(FEATURES_COL)
            .setRawPredictionCol(_MARGINS)
            .setProbabilityCol(_PROBABILITIES)
            .setPredictionCol(_PREDICTION)
        )
        return cls(
            PipelineModel(
                [*feature_stages, classifier_stage, build_label_stage(labels)]
            )
        )

    @property
    def terms(self) -> list[str]:
        """The vocabulary terms, ordered by feature index."""
        return get_stage(self.pipeline, CountVectorizerModel).vocabulary

    @property
    def term_scales(self) -> list[float]:
        """The scaling factor that converts each term's count to its feature value."""
        return (
            get_stage(self.pipeline, ElementwiseProduct)
            .getScalingVec()
            .toArray()
            .tolist()
        )

    @property
    def classifier(self) -> LogisticRegressionModel:
        return get_stage(self.pipeline, LogisticRegressionModel)

    @property
    def labels(self) -> list[str]:
        """The tags, ordered by label index."""
        return get_stage(self.pipeline, IndexToString).getLabels()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most probable label for ``text`` as index ``prediction`` and name ``topic``."""
        output_cols = {
            "prediction": F.col(_PREDICTION).cast("int"),
            "topic": F.col(_TOPIC),
        }
        return self._transform(df).withColumns(output_cols).drop(*_INTERNAL_COLUMNS)

    def suggest(self, df: DataFrame, count: int) -> DataFrame:
        """Return the top ``count`` topics for each ``text``, one row each, ranked by ``place``.

        As in ``predict``, topics are ranked by margin and ties go to the lower label.
        """
        labels = self.labels
        candidates = F.arrays_zip(
            vector_to_array(F.col(_MARGINS)).alias("margin"),
            F.sequence(F.lit(len(labels)), F.lit(1)).alias("precedence"),
            F.lit(labels).alias("topic"),
            vector_to_array(F.col(_PROBABILITIES)).alias("probability"),
        )
        top_topics = F.slice(F.sort_array(candidates, asc=False), 1, count)
        ranked_df = self._transform(df).select(
            "*", F.posexplode(top_topics).alias("_rank", "_best")
        )
        return ranked_df.select(
            *df.columns,
            (F.col("_rank") + 1).alias("place"),
            "_best.topic",
            "_best.probability",
        )

    def tag_probability(self, examples: DataFrame) -> DataFrame:
        """Return one row per example and tag with its ``probability`` (null for unknown tags)."""
        label = F.array_position(F.lit(self.labels), F.col("tag")).cast("int") - 1
        probability = F.get(vector_to_array(F.col(_PROBABILITIES)), label)
        exploded_df = explode_labels(self._transform(examples))
        return exploded_df.withColumn("probability", probability).drop(
            *_INTERNAL_COLUMNS
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(df.withColumn(TEXT_COL, F.col("text")))


def get_stage(pipeline: PipelineModel, stage_type: type[Stage]) -> Stage:
    """Return the pipeline stage of the given type, raising unless there is exactly one."""
    stages = [stage for stage in pipeline.stages if isinstance(stage, stage_type)]
    if len(stages) != 1:
        raise ValueError(
            f"Expected one {stage_type.__name__} in the pipeline, found {len(stages)}"
        )
    return stages[0]


def _build_count_vectorizer(terms: Sequence[str]) -> CountVectorizerModel:
    """Build a vectorizer, sending the terms to the JVM as one newline-delimited string if possible.

    This avoids the per-term JVM calls that ``from_vocabulary`` makes.
    """
    joined_terms = "\n".join(terms)
    if joined_terms.count("\n") != len(terms) - 1:
        return CountVectorizerModel.from_vocabulary(list(terms), inputCol=_TOKENS)
    jvm = SparkSession.active()._jvm
    vocabulary = jvm.java.util.regex.Pattern.compile("\n").split(joined_terms, -1)
    vectorizer = CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(vocabulary)
    )
    vectorizer.set(vectorizer.vocabSize, len(terms))
    return vectorizer
