"""Readers for the landing folder: Parquet files of posts at any depth, with varying schemas."""

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from topicloom import schemas
from topicloom.sources import task_files
from topicloom.sources.literal import create_literal_df
from topicloom.sources.scratch import new_scratch_path
from topicloom.sources.storage import FileSnapshot, Storage, join

POSTS_FOLDER = "Posts"
FILE_SUFFIX = ".parquet"
FILE_METADATA_SCHEMA = "path string, size long, modified_at long"

# Staging folders that Spark and Hadoop use for uncommitted writes.
_TEMP_FOLDER_PATTERN = re.compile(r"/(?:_temporary|\.spark-staging-[^/]*)/")
_RECURSIVE_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": f"*{FILE_SUFFIX}",
}


def list_landed_files(spark: SparkSession, landing_dir: str) -> dict[str, FileSnapshot]:
    """Every ``*.parquet`` file below ``landing/Posts``, whatever its name, by its path from there.

    Only empty files and those in the work folders of an unfinished write are passed over.
    """
    files = Storage(spark, landing_dir).files_below(join(landing_dir, POSTS_FOLDER))
    return {
        path: metadata
        for path, metadata in files.items()
        if path.endswith(FILE_SUFFIX)
        and metadata.size
        and not _TEMP_FOLDER_PATTERN.search(f"/{path}")
    }


def landed_file_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the result of ``list_landed_files`` as a DataFrame with ``FILE_METADATA_SCHEMA``."""
    files = list_landed_files(spark, landing_dir)
    return create_literal_df(
        spark,
        FILE_METADATA_SCHEMA,
        [(path, *metadata) for path, metadata in files.items()],
    )


def read_grouped_by_schema(
    spark: SparkSession, landing_dir: str, paths: Iterable[str]
) -> list[DataFrame]:
    """Read the given paths from ``list_landed_files``, preserving their source types.

    Return a single DataFrame if the schemas can be merged, otherwise one per distinct schema.
    """
    folder = Storage(spark, landing_dir).qualified(join(landing_dir, POSTS_FOLDER))
    readable_paths = _resolve_readable_paths(
        spark, [join(folder, path) for path in paths]
    )
    if not readable_paths:
        return []
    try:
        return [_read_with_merged_schema(spark, readable_paths)]
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    return [
        _read_with_merged_schema(spark, group)
        for group in _group_paths_by_schema(spark, readable_paths)
    ]


def stream_landed_files(reader: DataStreamReader, landing_dir: str) -> DataFrame:
    """Stream one ``landed_file_table`` metadata row per new file, without opening the files."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = reader.load(
        join(landing_dir, POSTS_FOLDER), "binaryFile", schema, **_RECURSIVE_READ_OPTIONS
    )
    return files.select(
        _relative_file_path(files, join(landing_dir, POSTS_FOLDER)).alias("path"),
        F.col("length").alias("size"),
        F.unix_millis("modificationTime").alias("modified_at"),
    ).filter("size > 0")


def stream_landed_deliveries(reader: DataStreamReader, landing_dir: str) -> DataFrame:
    """Stream landed rows as deliveries, with their source file's path and modification time.

    The files must have the declared types. A file stream ignores names that start with ``_`` or
    ``.``, so such files raise an error instead of being silently skipped.
    """
    posts = reader.schema(schemas.LANDED_POSTS).parquet(
        join(landing_dir, POSTS_FOLDER), **_RECURSIVE_READ_OPTIONS
    )
    if hidden_paths := sorted(
        filter(is_hidden, list_landed_files(posts.sparkSession, landing_dir))
    ):
        raise ValueError(
            f"Rename these files, which a stream can't see: {', '.join(hidden_paths)}"
        )
    modified_micros = F.unix_micros(
        posts.metadataColumn("_metadata")["file_modification_time"]
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    lineage_columns = {
        "row_id": get_or_derive_row_id(posts),
        "file_path": _relative_file_path(posts, landing_dir),
        "delivered_at": F.timestamp_add("MICROSECOND", modified_micros, epoch),
    }
    return posts.withColumns(lineage_columns).select(schemas.DELIVERIES.names)


def get_or_derive_row_id(source_df: DataFrame) -> Column:
    """Return ``row_id``, falling back to the file path hash plus the row index when it is null."""
    metadata = source_df.metadataColumn("_metadata")
    base_id = F.shiftrightunsigned(F.xxhash64(metadata["file_path"]), 2)
    return F.coalesce("row_id", base_id + metadata["row_index"])


def is_hidden(path: str) -> bool:
    """Return whether Spark's file listing skips this path."""
    return any(name.startswith(("_", ".")) for name in path.split("/"))


def _relative_file_path(source_df: DataFrame, folder: str) -> Column:
    root = join(Storage(source_df.sparkSession, folder).qualified(folder), "")
    uri = source_df.metadataColumn("_metadata")["file_path"]
    # Escape "+": it is literal in a file URI, but form decoding would turn it into a space.
    return F.substr(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), F.lit(len(root) + 1)
    )


def _resolve_readable_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Substitute copies for hidden files, which Spark ignores even when passed explicitly."""
    hidden_paths = [path for path in paths if is_hidden(path.rpartition("/")[2])]
    copies = _copy_hidden_files(spark, hidden_paths) if hidden_paths else {}
    return [copies.get(path, path) for path in paths]


def _copy_hidden_files(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Copy files to scratch storage and return a mapping of source to destination paths.

    Copies run on the executors, or on the driver if only Hadoop supports the file system.
    """
    scratch_path = new_scratch_path(spark, "landed")
    folder = Storage(spark, scratch_path).qualified(scratch_path)
    copies = {
        path: join(folder, f"{index}{FILE_SUFFIX}") for index, path in enumerate(paths)
    }
    if task_files.is_arrow_supported(paths[0]) and task_files.is_arrow_supported(
        folder
    ):
        task_files.ship_library(spark)
        files = create_literal_df(spark, "path string, copy string", copies.items())
        files.mapInArrow(_copy_file_batches, "files long").collect()
    else:
        storage = Storage(spark, paths[0])
        for path, destination in copies.items():
            storage.copy_file(path, destination)
    return copies


def _copy_file_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            task_files.copy_file(row["path"], row["copy"])
        yield pa.record_batch({"files": [len(batch)]})


def _read_with_merged_schema(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    return spark.read.parquet(
        *escaped_paths, mergeSchema=True, recursiveFileLookup=True
    )


def _group_paths_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> list[list[str]]:
    """Group paths by schema, reading the Parquet footers on the executors."""
    task_files.ship_library(spark)
    files = create_literal_df(spark, "path string", [(path,) for path in paths])
    file_schemas = files.mapInArrow(_append_schema_column, "path string, schema string")
    schema_hashes = file_schemas.select(
        "path", F.sha2("schema", 256).alias("schema")
    ).toArrow()
    return (
        schema_hashes.group_by("schema")
        .aggregate([("path", "list")])["path_list"]
        .to_pylist()
    )


def _append_schema_column(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def read_schema(path: str) -> str:
        with task_files.open_file(path) as file:
            return repr(list(pq.read_metadata(file).schema))

    for batch in batches:
        yield batch.append_column(
            "schema", pa.array(map(read_schema, batch["path"].to_pylist()))
        )
