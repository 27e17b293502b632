"""Preparation of classifier training data from posts, with one row per question and tag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.tags import count_tags, parse_tags
from topicloom.functions.text import model_text, strip_markup
from topicloom.operators.posts import QUESTION, questions, with_body


def explode_tags(posts: DataFrame) -> DataFrame:
    """Return one row per post and ``tag``, with the tag's zero-based position in ``tag_no``."""
    return posts.select("*", F.posexplode(parse_tags("tags")).alias("tag_no", "tag"))


def question_tags(posts: DataFrame, post_types: DataFrame) -> DataFrame:
    """Return ``id, text, tag`` for all questions, with markup stripped but no other cleaning."""
    stripped = questions(posts, post_types).withColumn("text", strip_markup("body"))
    return explode_tags(stripped).select("id", "text", "tag")


def training_questions(posts: DataFrame, post_types: DataFrame) -> DataFrame:
    """Return questions with non-null body and tags, adding the cleaned ``text``."""
    eligible = with_body(questions(posts, post_types)).filter(F.col("tags").isNotNull())
    return eligible.withColumn("text", model_text("body"))


def training_rows(posts: DataFrame, post_types: DataFrame) -> DataFrame:
    """Return ``id, text, tag`` for each tag of each training question.

    Text is cleaned before the tags are exploded, so cleaning runs once per question.
    """
    return explode_tags(training_questions(posts, post_types)).select(
        "id", "text", "tag"
    )


def training_documents(posts: DataFrame, post_types: DataFrame) -> DataFrame:
    """Return each training question's ``text``, with its training row count in ``copies``.

    This yields the same term statistics as the training rows but tokenizes each text only once.
    """
    return training_questions(posts, post_types).select(
        "text", count_tags("tags").alias("copies")
    )


def training_funnel(posts: DataFrame, post_types: DataFrame) -> DataFrame:
    """Count rows, posts and training rows by first exclusion reason, or ``used`` if none apply."""
    type_lookup = post_types.select(
        F.col("id").alias("posttypeid"),
        F.col("type").eqNullSafe(QUESTION).alias("is_question"),
    )
    outcome = (
        F.when(F.col("posttypeid").isNull(), "null_type")
        .when(F.col("is_question").isNull(), "unknown_type")
        .when(~F.col("is_question"), "not_question")
        .when(F.col("body").isNull(), "null_body")
        .when(F.col("tags").isNull(), "null_tags")
        .otherwise("used")
    )
    training_row_count = F.when(
        F.col("outcome") == "used", count_tags("tags")
    ).otherwise(0)
    return (
        posts.join(type_lookup, "posttypeid", "left")
        .withColumn("outcome", outcome)
        .groupBy("outcome")
        .agg(
            F.count("*").alias("post_rows"),
            F.count_distinct("id").alias("post_count"),
            F.sum(training_row_count).alias("training_rows"),
        )
    )
