"""Model evaluation on labelled examples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.model.topic_model import TopicModel
from topicloom.operators.examples import explode_labels
from topicloom.operators.metrics import tag_outcomes


def evaluate(model: TopicModel, examples: DataFrame) -> DataFrame:
    """Score the examples and return their ``tag_outcomes``, excluding tags unseen in training."""
    return tag_outcomes(
        explode_labels(model.predict(examples)).filter(F.col("tag").isin(model.labels))
    )
