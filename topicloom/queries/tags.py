"""Reports on author-assigned tags. None of them needs a model."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators import tag_stats
from topicloom.operators.changes import merged_posts
from topicloom.operators.posts import answers, questions
from topicloom.operators.prepare import training_rows
from topicloom.plans.reporting import publish_tag_report, top_topics
from topicloom.sources.report_file import RESULT_CAP, ReportFile
from topicloom.sources.scratch import materialize, new_scratch_path
from topicloom.sources.tables import Tables

PREVIEW_LINES = 100


def tag_popularity_report(spark: SparkSession, data: str) -> DataFrame:
    """Publish all tag counts as a single CSV file, and return its first 5,000 rows."""
    return _published_report(spark, data).read().limit(RESULT_CAP)


def report_top5_topics(spark: SparkSession, data: str) -> DataFrame:
    """Return the top five topics from the SQL view of the published tag report."""
    return top_topics(spark, _published_report(spark, data).folder, count=5)


def report_top100_headerless(spark: SparkSession, data: str) -> DataFrame:
    """Return the first 100 records of the published tag report as text, including the header."""
    return _published_report(spark, data).read_lines().limit(PREVIEW_LINES)


def tag_monthly_trend(spark: SparkSession, data: str) -> DataFrame:
    """Return each tag's share of questions per month."""
    return tag_stats.monthly_tag_shares(_questions(Tables(spark, data)))


def tag_cooccurrence(spark: SparkSession, data: str) -> DataFrame:
    """Return tag pairs that co-occur on questions and so compete as labels for the same text."""
    return tag_stats.tag_cooccurrence(_questions(Tables(spark, data)))


def tag_popularity_with_answers(spark: SparkSession, data: str) -> DataFrame:
    """Count posts per tag, attributing answers to the tags of their parent question."""
    tables = Tables(spark, data)
    return tag_stats.tag_counts_with_answers(
        _questions(tables), answers(tables.posts(), tables.post_types())
    )


def tag_answer_report(spark: SparkSession, data: str) -> DataFrame:
    """Report answer coverage per tag, using the latest state of each post."""
    tables = Tables(spark, data)
    post_metadata = tables.posts().drop("body", "title", "lasteditordisplayname")
    posts = materialize(
        merged_posts(post_metadata, tables.deliveries()), "newest-posts"
    )
    post_types = tables.post_types()
    return tag_stats.answer_coverage(
        questions(posts, post_types), answers(posts, post_types)
    )


def top_askers_per_tag(spark: SparkSession, data: str) -> DataFrame:
    """Return the top five users by question count for each tag."""
    tables = Tables(spark, data)
    return tag_stats.top_askers(_questions(tables), tables.users())


def tag_drift(spark: SparkSession, data: str) -> DataFrame:
    """Compare tag distributions in the snapshot and deliveries to detect when to retrain."""
    tables = Tables(spark, data)
    return tag_stats.tag_drift(
        training_rows(tables.posts(), tables.post_types()),
        training_rows(tables.deliveries(), tables.post_types()),
    )


def _questions(tables: Tables) -> DataFrame:
    return questions(tables.posts(), tables.post_types())


def _published_report(spark: SparkSession, data: str) -> ReportFile:
    report_path = new_scratch_path(spark, "report")
    publish_tag_report(spark, data, report_path)
    return ReportFile(spark, report_path)
