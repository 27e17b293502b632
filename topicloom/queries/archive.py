"""Queries that preview, validate and archive posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.posts import with_type
from topicloom.operators.quality import audit_landing, find_foreign_key_violations
from topicloom.plans.archive import MONTH, merge_deliveries, store_by_month
from topicloom.plans.history import update_history
from topicloom.sources.scratch import new_scratch_path
from topicloom.sources.tables import Tables, resolve_table_path

PREVIEW_ROWS = 20


def posts_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a few arbitrary posts with all columns."""
    return Tables(spark, data_dir).posts().limit(PREVIEW_ROWS)


def posts_with_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join posts to their type name, dropping posts of an unknown type."""
    tables = Tables(spark, data_dir)
    return with_type(tables.posts(), tables.post_types())


def posts_link_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys to missing types, users and posts, which joins would silently drop."""
    tables = Tables(spark, data_dir)
    return find_foreign_key_violations(
        tables.posts(), tables.post_types(), tables.users()
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's new posts and late rows, and whether the daily copy ingests it."""
    tables = Tables(spark, data_dir)
    return audit_landing(tables.deliveries(), tables.posts())


def posts_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the snapshot, keeping the latest state of each post."""
    input_paths = resolve_table_path(data_dir, "posts"), resolve_table_path(
        data_dir, "daily_posts"
    )
    return merge_deliveries(
        spark, *input_paths, new_scratch_path(spark, "current")
    ).drop("delivered_at")


def lake_monthly_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition snapshot and deliveries by creation month, and count rows and posts per month."""
    input_paths = resolve_table_path(data_dir, "posts"), resolve_table_path(
        data_dir, "daily_posts"
    )
    return (
        store_by_month(spark, *input_paths, new_scratch_path(spark, "monthly"))
        .groupBy(MONTH)
        .agg(
            F.count("*").alias("row_count"), F.count_distinct("id").alias("post_count")
        )
    )


def post_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each post with its validity dates (SCD Type 2)."""
    input_paths = resolve_table_path(data_dir, "posts"), resolve_table_path(
        data_dir, "daily_posts"
    )
    return update_history(spark, *input_paths, new_scratch_path(spark, "history"))
