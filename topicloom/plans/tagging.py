"""Jobs that train and apply the multi-label tag classifier."""

from pyspark.sql import DataFrame, SparkSession

from topicloom import schemas
from topicloom.functions.text import model_text
from topicloom.model.tag_sets import MIN_RELATIVE_SCORE, TagSetModel, fit_tag_sets
from topicloom.operators.distribution import repartition_if_needed
from topicloom.operators.posts import questions, with_body
from topicloom.plans.preparation import staged_examples
from topicloom.sources.landing import get_or_derive_row_id
from topicloom.sources.parquet import read_posts, write_parquet
from topicloom.sources.tables import Tables, load_stop_words
from topicloom.sources.versions import VersionedFolder


def train_tag_sets(
    spark: SparkSession,
    staging: str,
    model: str,
    *,
    stop_words: str | None = None,
    replace: bool = False,
) -> None:
    """Train the multi-label tag classifier on the staged questions, and save the model."""
    if not replace:
        VersionedFolder(spark, model).require_vacant()
    fit_tag_sets(
        staged_examples(spark, staging), load_stop_words(spark, stop_words)
    ).save(model)


def predict_tag_sets(
    spark: SparkSession,
    posts: str,
    staging: str,
    model: str,
    target: str,
    *,
    min_share: float = MIN_RELATIVE_SCORE,
) -> DataFrame:
    """Write ``row_id, id, predicted_tags`` for each question in ``posts`` that has a body.

    Post types are read from ``staging``. Raising ``min_share`` gives fewer, higher-confidence tags.
    """
    posts_df = read_posts(spark, posts, schemas.LANDED_POSTS)
    posts_with_row_id = repartition_if_needed(
        posts_df.withColumn("row_id", get_or_derive_row_id(posts_df))
    )
    questions_df = with_body(
        questions(posts_with_row_id, Tables(spark, staging).post_types())
    )
    texts = questions_df.select("row_id", "id", model_text("body").alias("text"))
    return write_parquet(
        TagSetModel.load(spark, model).predict(texts, min_share), target
    )
