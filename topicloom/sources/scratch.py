"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from topicloom.sources.storage import Storage, join, generate_unique_name

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    Falls back to the local temp directory only when Spark runs in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )


def get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch folder, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    parent = get_checkpoint_root(spark)
    with _lock:
        if (app_id, parent) not in _application_folders:
            folder = Storage(spark, parent).folder_until_exit(parent, "topicloom")
            _application_folders[app_id, parent] = folder
        return _application_folders[app_id, parent]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the application's scratch folder."""
    return join(get_application_folder(spark), generate_unique_name(purpose))


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and return a DataFrame backed by them.

    This truncates the lineage. Unlike caching, it survives executor loss, and it gives the
    optimiser accurate size statistics for choosing a join strategy.
    """
    return _read_back(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on context exit, e.g. after a micro-batch."""
    spark = rows.sparkSession
    parent = get_application_folder(spark)
    with Storage(spark, parent).temporary_folder(parent) as temp_folder:
        yield _read_back(rows, join(temp_folder, "rows"))


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
