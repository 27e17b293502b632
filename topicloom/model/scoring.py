"""Scoring transformations for batch or streaming posts, for use with ``DataFrame.transform``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.text import model_text
from topicloom.model.topic_model import TopicModel
from topicloom.operators.posts import with_body


def score_posts(
    posts: DataFrame, model: TopicModel, raw_body: bool = False
) -> DataFrame:
    """Score the posts that have a body, adding ``text``, ``prediction`` and ``topic``.

    The body is cleaned as in training. With ``raw_body`` it is only lower-cased and split on
    whitespace, so words adjacent to markup or punctuation do not match the vocabulary.
    """
    text = F.col("body") if raw_body else model_text("body")
    return model.predict(with_body(posts).withColumn("text", text))


def compare_with_raw_scoring(posts: DataFrame, model: TopicModel) -> DataFrame:
    """Score raw and cleaned bodies in one pass, adding ``raw_topic``, ``topic`` and ``changed``."""
    raw_scored = score_posts(posts, model, raw_body=True).withColumnRenamed(
        "topic", "raw_topic"
    )
    changed = (F.col("raw_topic") != F.col("topic")).alias("changed")
    return score_posts(raw_scored, model).select(
        *posts.columns, "raw_topic", "topic", changed
    )


def suggest_topics(posts: DataFrame, model: TopicModel, count: int = 3) -> DataFrame:
    """Return the ``count`` most probable topics for each body as ``place, topic, probability``."""
    return model.suggest(with_body(posts).withColumn("text", model_text("body")), count)
