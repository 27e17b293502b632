"""Queries that ingest, parse and convert source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom import schemas
from topicloom.operators.conform import count_conversion_losses
from topicloom.operators.records import parse_records
from topicloom.plans.ingest import convert_posts, copy_dimensions, read_lake_table
from topicloom.plans.users import refresh_users, validate_user_records
from topicloom.sources.scratch import new_scratch_path
from topicloom.sources.tables import Tables, resolve_table_path


def weekly_dimension_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy users and post types to a lake as quoted text, and read both copies back."""
    lake = new_scratch_path(spark, "lake")
    copy_dimensions(spark, data_dir, lake)
    users, post_types = (
        read_lake_table(spark, lake, name).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name in ("users", "posttypes")
    )
    return users.unionByName(post_types, allowMissingColumns=True)


def users_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the users export. Malformed records are kept, with nulls for unparseable fields."""
    return parse_records(Tables(spark, data_dir).user_records(), schemas.USERS)


def users_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the users export, and return the quarantined records with rejection reasons."""
    output_paths = new_scratch_path(spark, "accepted"), new_scratch_path(
        spark, "quarantine"
    )
    return validate_user_records(
        spark, resolve_table_path(data_dir, "user_export"), *output_paths
    ).rejected


def users_weekly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh last week's exported users from the source, and return the changes."""
    return refresh_users(
        spark,
        data_dir,
        resolve_table_path(data_dir, "user_export"),
        new_scratch_path(spark, "users"),
    )


def posts_type_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the legacy posts to the declared schema, and read the output back."""
    return convert_posts(
        spark,
        resolve_table_path(data_dir, "legacy_posts"),
        new_scratch_path(spark, "converted"),
    )


def type_conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legacy values nulled or truncated by type conversion, per column."""
    return count_conversion_losses(
        Tables(spark, data_dir).read("legacy_posts"), schemas.POSTS
    )
