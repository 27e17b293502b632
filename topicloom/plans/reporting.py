"""Jobs that score posts, publish the report and query it."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.model.scoring import score_posts
from topicloom.model.store import ModelStore
from topicloom.operators.distribution import repartition_if_needed
from topicloom.operators.posts import questions
from topicloom.operators.ranking import top_n_rows
from topicloom.operators.tag_stats import tag_counts
from topicloom.operators.topic_stats import topic_counts
from topicloom.plans.ingest import copy_landed_posts
from topicloom.plans.layout import Lake
from topicloom.sources.parquet import read_parquet, read_posts, write_parquet
from topicloom.sources.report_file import RESULT_CAP, ReportFile, report_order
from topicloom.sources.tables import Tables

REPORT_VIEW = "topic_report"


def write_scored_posts(
    spark: SparkSession, posts: str, model: str, scores: str, *, raw_body: bool = False
) -> DataFrame:
    """Score posts with the saved model and write ``id, tags, prediction, topic`` for each."""
    scored = _score_files(spark, posts, model, raw_body)
    return write_parquet(scored.select("id", "tags", "prediction", "topic"), scores)


def publish_stored_scores(spark: SparkSession, scores: str, report: str) -> DataFrame:
    """Publish topic counts for previously scored posts."""
    return _publish_report(
        topic_counts(read_parquet(spark, scores, "topic string")), report
    )


def publish_topic_report(
    spark: SparkSession, posts: str, model: str, report: str, *, raw_body: bool = False
) -> DataFrame:
    """Score posts with the saved model and publish the post count per topic.

    ``report`` is the folder of the report file. With ``raw_body``, bodies are not cleaned.
    """
    return _publish_report(
        topic_counts(_score_files(spark, posts, model, raw_body)), report
    )


def run_daily(
    spark: SparkSession,
    landing: str,
    lake: str,
    model: str,
    report: str,
    *,
    raw_body: bool = False,
) -> DataFrame:
    """Copy the landed posts to the lake and, on success, publish the topic report."""
    copy_landed_posts(spark, landing, lake)
    return publish_topic_report(
        spark, Lake.at(lake).posts, model, report, raw_body=raw_body
    )


def publish_tag_report(spark: SparkSession, staging: str, report: str) -> DataFrame:
    """Publish counts of author-assigned tags in the topic report format."""
    tables = Tables(spark, staging)
    return _publish_report(
        tag_counts(questions(tables.posts(), tables.post_types())), report
    )


def top_topics(spark: SparkSession, report: str, *, count: int = 5) -> DataFrame:
    """Return the most frequent topics in a published report, regardless of its row order."""
    ReportFile(spark, report).create_view(REPORT_VIEW)
    return top_n_rows(spark.table(REPORT_VIEW), report_order(), count).select(
        "place", "topic", "qty"
    )


def query_report(
    spark: SparkSession, report: str, statement: str, *, max_rows: int = RESULT_CAP
) -> DataFrame:
    """Run a SQL statement on a published report, registered as the ``topic_report`` view."""
    ReportFile(spark, report).create_view(REPORT_VIEW)
    return spark.sql(statement).limit(max_rows)


def _score_files(
    spark: SparkSession, posts: str, model: str, raw_body: bool
) -> DataFrame:
    posts_df = repartition_if_needed(read_posts(spark, posts))
    return posts_df.transform(score_posts, ModelStore(spark, model).load(), raw_body)


def _publish_report(counts: DataFrame, report: str) -> DataFrame:
    report_file = ReportFile(counts.sparkSession, report)
    report_file.publish(counts)
    return report_file.read()
