"""Queries that transform posts into labelled training rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.tags import count_tags, parse_tags
from topicloom.functions.text import clean_text, strip_markup
from topicloom.model.settings import PENALISED_SETTINGS
from topicloom.operators import splits
from topicloom.operators.distribution import repartition_if_needed
from topicloom.operators.labels import decode_labels, encode_tags, filter_top_tags
from topicloom.operators.posts import (
    collapse_duplicate_posts,
    deduplicate_posts,
    questions,
)
from topicloom.operators.prepare import (
    explode_tags,
    training_funnel,
    training_questions,
)
from topicloom.plans.preparation import (
    checkpoint_question_tags,
    load_labels,
    save_labels,
    staged_training_rows,
)
from topicloom.sources.scratch import new_scratch_path
from topicloom.sources.tables import Tables


def post_clean_text(spark: SparkSession, data: str) -> DataFrame:
    """Return each post's body as markup-free text, cleaned model input and letters-only text."""
    posts = collapse_duplicate_posts(
        repartition_if_needed(Tables(spark, data).posts()), "body"
    )
    return posts.select("id", strip_markup("body").alias("plain_text")).withColumns(
        {
            "clean_text": clean_text("plain_text"),
            "strict_text": clean_text("plain_text", letters_only=True),
        }
    )


def post_tag_lists(spark: SparkSession, data: str) -> DataFrame:
    """Return the parsed tag list and tag count for each post."""
    return deduplicate_posts(Tables(spark, data).posts(), "tags").select(
        "id",
        parse_tags("tags").alias("tag_list"),
        count_tags("tags").alias("tag_count"),
    )


def question_tag_checkpoint(spark: SparkSession, data: str) -> DataFrame:
    """Write a training checkpoint with one row per question and tag, and read it back."""
    return checkpoint_question_tags(
        spark, data, new_scratch_path(spark, "checkpoint")
    ).rows


def training_table(spark: SparkSession, data: str) -> DataFrame:
    """Return the classifier's input: one row per question and tag, with the cleaned text."""
    return staged_training_rows(spark, data)


def training_row_funnel(spark: SparkSession, data: str) -> DataFrame:
    """Count the posts dropped by each filter and the training rows produced by the rest."""
    tables = Tables(spark, data)
    return training_funnel(tables.posts(), tables.post_types())


def top_tags_training_table(spark: SparkSession, data: str) -> DataFrame:
    """Return labelled training rows for the 20 most frequent tags, to limit model size."""
    return filter_top_tags(
        staged_training_rows(spark, data), PENALISED_SETTINGS.top_tags
    )


def split_by_post(spark: SparkSession, data: str) -> DataFrame:
    """Return each training question's row count and its 90/10 split assignment."""
    tables = Tables(spark, data)
    return (
        training_questions(tables.posts(), tables.post_types())
        .groupBy("id")
        .agg(F.sum(count_tags("tags")).alias("tag_rows"))
        .transform(splits.split_by_post)
    )


def label_index(spark: SparkSession, data: str) -> DataFrame:
    """Index the tags by descending frequency, then save and reload the label index."""
    labels_path = new_scratch_path(spark, "labels")
    save_labels(spark, data, labels_path)
    return load_labels(spark, labels_path)


def daily_label_round_trip(spark: SparkSession, data: str) -> DataFrame:
    """Encode and decode delivered tags with the saved label index. Unseen tags map to null."""
    tables = Tables(spark, data)
    labels = label_index(spark, data)
    tags = explode_tags(questions(tables.deliveries(), tables.post_types()))
    return decode_labels(
        encode_tags(tags.select("row_id", "tag_no", "tag"), labels), labels
    )
