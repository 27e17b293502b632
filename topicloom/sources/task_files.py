"""Direct shared storage access for Python tasks, and code distribution to executors.

A location is a URI that Arrow can open: a mounted path, HDFS, S3, GCS or Azure storage.
"""

import io
import posixpath
import shutil
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

import topicloom
from topicloom.sources.scratch import new_scratch_path
from topicloom.sources.storage import Storage, generate_unique_name

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_COPY_CHUNK_BYTES = 8 * 2**20


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip and ship this package to executors, unless Spark already distributed it as an archive."""
    root = Path(topicloom.__file__).parent
    if not root.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(root.rglob("*.py")):
            archive.writestr(str(module.relative_to(root.parent)), module.read_bytes())
    path = f"{new_scratch_path(spark, 'code')}.zip"
    storage = Storage(spark, path)
    storage.write_bytes(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(storage.qualified(path))


@contextmanager
def create(location: str) -> Iterator[pa.NativeFile]:
    """Open a file for an atomic write, so that task retries are safe."""
    filesystem, path = _resolve_filesystem(location)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = posixpath.join(folder, generate_unique_name("_draft"))
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def copy_file(source: str, target: str) -> None:
    """Copy a file in chunks, possibly to another file system."""
    with open_file(source) as source_file, create(target) as target_file:
        shutil.copyfileobj(source_file, target_file, _COPY_CHUNK_BYTES)


def is_arrow_supported(location: str) -> bool:
    """Return whether Arrow supports the location's file system. Some are Hadoop-only."""
    try:
        _resolve_filesystem(location)
    except (pa.ArrowException, OSError):
        return False
    return True


def open_file(location: str) -> pa.NativeFile:
    """Open a file for sequential or random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def read_file_buffer(location: str) -> pa.Buffer:
    """Read a file into a buffer, memory-mapping it if it is on local or mounted storage."""
    filesystem, path = _resolve_filesystem(location)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else filesystem.open_input_file(path) as file:
        return file.read_buffer()


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop location.

    Hadoop paths are unescaped, whereas Arrow requires percent-encoded URIs.
    """
    if location.startswith("/"):
        return fs.LocalFileSystem(), location
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )
