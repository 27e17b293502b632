"""Ingest source data into the lake and stage it as typed tables."""

import posixpath
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom import schemas
from topicloom.operators.conform import conform_to_schema
from topicloom.operators.quality import profile_tables
from topicloom.operators.records import parse_records
from topicloom.plans.concurrency import run_concurrently
from topicloom.plans.layout import Lake
from topicloom.sources.copied_files import CopiedFileManifest
from topicloom.sources.database import Database
from topicloom.sources.landing import landed_file_table, read_grouped_by_schema
from topicloom.sources.parquet import (
    add_parquet_files,
    read_parquet,
    read_posts,
    write_parquet,
)
from topicloom.sources.published import PublishedFolder
from topicloom.sources.quoted_text import read_quoted_text, write_quoted_text
from topicloom.sources.storage import FileSnapshot
from topicloom.sources.tables import Tables, resolve_table_path
from topicloom.sources.versions import VersionedFolder, resolve_current_path

DIMENSION_SCHEMAS = {"users": schemas.USERS, "posttypes": schemas.POST_TYPES}
STAGING_SCHEMAS = {"posts": schemas.POSTS, **DIMENSION_SCHEMAS}


def read_source_table(
    spark: SparkSession, source: str, name: str, database_schema: str | None = None
) -> DataFrame:
    """Read a dimension table and conform it to its schema in ``DIMENSION_SCHEMAS``.

    ``source`` is a JDBC URL or a folder of tables.
    """
    is_database = source.startswith("jdbc:")
    tables = (
        Database(spark, source, database_schema)
        if is_database
        else Tables(spark, source)
    )
    return conform_to_schema(tables.read(name), DIMENSION_SCHEMAS[name])


def read_lake_table(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """Read the lake's copy of a table listed in ``DIMENSION_SCHEMAS``."""
    return read_quoted_text(
        spark, getattr(Lake.at(lake), name), DIMENSION_SCHEMAS[name]
    )


def copy_dimensions(
    spark: SparkSession, source: str, lake: str, *, database_schema: str | None = None
) -> None:
    """Copy the users and post types into the lake as fully quoted text.

    ``source`` is a JDBC URL or a folder of Parquet tables. The tables are copied independently:
    if one fails, the other still replaces its previous copy.
    """

    def copy_table(name: str) -> None:
        df = read_source_table(spark, source, name, database_schema)
        write_quoted_text(df, getattr(Lake.at(lake), name))

    run_concurrently(spark, copy_table, DIMENSION_SCHEMAS)


def copy_landed_posts(spark: SparkSession, landing: str, lake: str) -> DataFrame:
    """Make the lake hold the rows of all Parquet files below ``landing/Posts``, each once.

    Columns are matched by name and converted to the declared types. Only new files are copied,
    and again those that were copied together with one that has since changed or gone.
    """
    target = PublishedFolder(spark, Lake.at(lake).posts)
    files = landed_file_table(spark, landing)
    target.settle()
    manifest = CopiedFileManifest(spark, target).current()
    stale_versions = _versions(manifest.join(files, files.columns, "anti"))
    valid_entries = manifest.filter(~F.col("version").isin(stale_versions))
    pending_files = _collect_pending_files(files, valid_entries)
    if pending_files or stale_versions:
        _copy_files(spark, landing, pending_files, target, _versions(valid_entries))
    return read_posts(spark, target.path, schemas.LANDED_POSTS)


def ingest_landed_files(
    spark: SparkSession, landing: str, lake: str, files: DataFrame
) -> None:
    """Ingest the files in a ``landed_file_table``, skipping paths already copied to the lake."""
    target = PublishedFolder(spark, Lake.at(lake).posts)
    target.settle()
    if pending_files := _collect_pending_files(
        files, CopiedFileManifest(spark, target).current()
    ):
        _copy_files(spark, landing, pending_files, target, target.shown())


def convert_posts(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy Parquet files of posts, conforming their columns and types to the declared schema."""
    df = spark.read.parquet(
        resolve_current_path(spark, source), recursiveFileLookup=True
    )
    return write_parquet(conform_to_schema(df, schemas.POSTS), target)


def stage_lake(
    spark: SparkSession,
    lake: str,
    staging: str,
    *,
    posts: str | None = None,
    user_records: str | None = None,
    replace: bool = False,
) -> None:
    """Atomically stage the lake's posts, post types and users as Parquet tables.

    ``posts`` overrides the posts source with another Parquet path, such as a training snapshot.
    ``user_records`` overrides the users source with a table of export records.
    """
    target = VersionedFolder(spark, staging)
    if not replace:
        target.require_vacant()
    if user_records is None:
        users = read_lake_table(spark, lake, "users")
    else:
        records = read_parquet(spark, user_records, schemas.TEXT_RECORDS)
        users = parse_records(records, schemas.USERS).drop("record_id")
    tables = {
        "posts": read_posts(spark, posts or Lake.at(lake).posts),
        "posttypes": read_lake_table(spark, lake, "posttypes"),
        "users": users,
    }
    with target.new_version() as version:
        run_concurrently(
            spark,
            lambda name: add_parquet_files(
                tables[name], resolve_table_path(version.path, name)
            ),
            tables,
        )


def profile_staging(spark: SparkSession, staging: str) -> DataFrame:
    """Count rows, nulls and distinct values for every column of the staged tables."""
    staged = Tables(spark, staging)
    return profile_tables(
        {name: staged.read(name, schema) for name, schema in STAGING_SCHEMAS.items()}
    )


def _versions(manifest: DataFrame) -> list[str]:
    return sorted(
        row.version for row in manifest.select("version").distinct().collect()
    )


def _collect_pending_files(
    files: DataFrame, manifest: DataFrame
) -> dict[str, FileSnapshot]:
    """Collect only the files missing from the manifest, as Spark's reader needs a list of paths."""
    rows = files.join(manifest, "path", "anti").collect()
    return {row.path: FileSnapshot(row.size, row.modified_at) for row in rows}


def _copy_files(
    spark: SparkSession,
    landing: str,
    files: dict[str, FileSnapshot],
    target: PublishedFolder,
    retained_versions: Iterable[str],
) -> None:
    dfs = [
        conform_to_schema(df, schemas.LANDED_POSTS)
        for df in read_grouped_by_schema(spark, landing, files)
    ]
    with target.update(retained_versions) as version_path:
        if dfs:
            add_parquet_files(reduce(DataFrame.union, dfs), version_path)
        CopiedFileManifest(spark, target).add(files, posixpath.basename(version_path))
