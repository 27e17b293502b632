"""Streaming queries, each run until all available deliveries are processed."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.queries.saved_models import TOPIC_MODEL
from topicloom.sources.scratch import new_scratch_path
from topicloom.sources.tables import resolve_table_path
from topicloom.streaming import appending, counting


def stream_training_rows(spark: SparkSession, data: str) -> DataFrame:
    """Append training rows as questions are delivered, and return the resulting table."""
    output_paths = new_scratch_path(spark, "training-rows"), new_scratch_path(
        spark, "progress"
    )
    return appending.append_training_rows(
        spark, _deliveries_path(data), data, *output_paths
    )


def stream_score_posts(spark: SparkSession, data: str) -> DataFrame:
    """Append topic predictions as posts are delivered, and return the resulting table."""
    model_path = TOPIC_MODEL.location(spark, data)
    output_paths = new_scratch_path(spark, "scores"), new_scratch_path(
        spark, "progress"
    )
    return appending.append_scores(
        spark, _deliveries_path(data), model_path, *output_paths
    )


def stream_topic_report(spark: SparkSession, data: str) -> DataFrame:
    """Publish running topic counts for the deliveries, and return the latest report."""
    model_path = TOPIC_MODEL.location(spark, data)
    output_paths = new_scratch_path(spark, "report"), new_scratch_path(spark, "state")
    return counting.update_topic_report(
        spark, _deliveries_path(data), model_path, *output_paths
    ).drop("place")


def stream_current_tag_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count questions per tag using the latest state of each post, accounting for retagging."""
    state_path = new_scratch_path(spark, "state")
    return counting.update_current_tag_counts(
        spark, _deliveries_path(data), data, state_path
    )


def stream_daily_tag_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count distinct delivered questions per creation date and tag, including all late arrivals."""
    state_path = new_scratch_path(spark, "state")
    return counting.update_daily_tag_counts(
        spark, _deliveries_path(data), data, state_path
    )


def stream_term_idf(spark: SparkSession, data: str) -> DataFrame:
    """Update the snapshot's document frequencies and IDF as questions are delivered."""
    state_path = new_scratch_path(spark, "state")
    return counting.update_term_weights(
        spark,
        _deliveries_path(data),
        data,
        state_path,
        stop_words=resolve_table_path(data, "stop_words"),
    )


def _deliveries_path(data: str) -> str:
    return resolve_table_path(data, "daily_posts")
