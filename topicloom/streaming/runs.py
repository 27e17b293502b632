"""Helpers for creating file streams and running them with the ``availableNow`` trigger."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from topicloom import schemas
from topicloom.sources.parquet import WRITE_OPTIONS
from topicloom.sources.storage import Storage

# By default Spark skips files more than a week older than the newest it has seen. A late-arriving
# file may keep its original modification time when moved into place, and must still be processed.
_MAX_FILE_AGE = "36500d"

# File that records the pinned model version, stored alongside the stream's checkpoint.
MODEL_PIN = "model-version"

# Process backlogs in micro-batches of this size, so a failure loses only the current batch's work.
BYTES_PER_BATCH = 256 * 2**30

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that processes each file once, regardless of its age."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return reader.option("maxFilesPerTrigger", files_per_batch)


def stream_deliveries(
    spark: SparkSession, location: str, files_per_batch: int | None
) -> DataFrame:
    """Stream delivered rows from a single Parquet file or recursively from a folder."""
    if Storage(spark, location).is_file(location):
        # The file source requires a folder or glob, so build a glob that matches only this file.
        location = f"{location[:-1]}[{location[-1]}]"
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        schemas.DELIVERIES
    )
    return reader.parquet(location, recursiveFileLookup=True)


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all available data since the last checkpoint, blocking until the query finishes."""
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_path
    ).awaitTermination()


def append_exactly_once(rows: DataFrame, table: str, checkpoint_path: str) -> DataFrame:
    """Append a stream's new rows to a Parquet table, and return the whole table.

    Spark reads only the files committed to the sink's metadata log, so orphaned files from an
    interrupted run are ignored.
    """
    run_available_now(
        rows.writeStream.format("parquet").options(path=table, **WRITE_OPTIONS),
        checkpoint_path,
    )
    return rows.sparkSession.read.schema(rows.schema.toNullable()).parquet(table)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in this context, unless a state store is already set."""
    if spark.conf.get(_STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_STATE_STORE_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
