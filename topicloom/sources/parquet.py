"""Parquet readers and writers."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom import schemas
from topicloom.sources.storage import Storage
from topicloom.sources.versions import VersionedFolder, resolve_current_path

# Cap the records per file: duplicate rows compress so well that a size limit alone could leave an
# unbounded number of them in one file, to be read by a single task.
WRITE_OPTIONS = {"compression": "snappy", "maxRecordsPerFile": 2_000_000}

MAX_BROADCAST_BYTES = 8 * 2**20

_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"


def read_parquet(
    spark: SparkSession, location: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet from a file, folder, glob, or the current version of a versioned folder.

    If ``schema`` is omitted, it is inferred from the files.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(resolve_current_path(spark, location))


def read_posts(
    spark: SparkSession, location: str, schema: StructType = schemas.POSTS
) -> DataFrame:
    """Read posts like ``read_parquet``, but with recursive file lookup.

    Partition discovery applies only if the table is partitioned by a column in ``schema``. For a
    streaming sink's output folder, only the files in the sink's metadata log are read.
    """
    path = resolve_current_path(spark, location)
    partition_cols = {
        name.partition("=")[0].lower()
        for name in Storage(spark, path).names(path, "*=*")
    }
    recursive = partition_cols.isdisjoint(schema.names)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=recursive)


def read_lookup(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read a lookup table, adding a broadcast hint if it is small on disk.

    A few types or tags account for most posts, so shuffling on these keys is heavily skewed. Tables
    over ``MAX_BROADCAST_BYTES`` fall back to a shuffle join and rely on AQE to handle the skew.
    """
    path = resolve_current_path(spark, location)
    df = spark.read.schema(schema).parquet(path)
    return (
        F.broadcast(df)
        if Storage(spark, path).size(path) <= MAX_BROADCAST_BYTES
        else df
    )


def write_parquet(rows: DataFrame, location: str) -> DataFrame:
    """Write ``rows`` as a new version of ``location`` and read them back."""
    spark = rows.sparkSession
    with VersionedFolder(spark, location).new_version() as version:
        add_parquet_files(rows, version.path)
    return spark.read.schema(rows.schema).parquet(version.path)


def add_parquet_files(
    rows: DataFrame, folder: str, partition_by: str | None = None, **options: str
) -> None:
    """Append ``rows`` to ``folder`` as Parquet files.

    Each write uses a random attempt ID. With the default ID, Hadoop would also commit any
    leftover output from a killed write to the same folder.
    """
    writer = rows.write.options(**WRITE_OPTIONS).option(
        _ATTEMPT_OPTION, secrets.randbits(31)
    )
    writer.options(**options).parquet(folder, mode="append", partitionBy=partition_by)
