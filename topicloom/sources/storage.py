"""Hadoop FileSystem operations that Spark's readers and writers do not expose."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

join = posixpath.join


def generate_unique_name(prefix: str) -> str:
    """Return a file or folder name with a random suffix to avoid collisions between runs."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


class FileSnapshot(NamedTuple):
    """A file's size in bytes and modification time in epoch milliseconds."""

    size: int
    modified_at: int


class Storage:
    """A wrapper around the Hadoop file system for ``location``.

    There is deliberately no method to delete an arbitrary path. The class only deletes folders
    that it named and created itself, so a mistyped argument cannot cause data loss.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop_class("Path")
        self._fs = self._path(location).getFileSystem(self._conf)
        # Use the raw local file system to avoid writing .crc checksum files.
        if self._hadoop_class("ChecksumFileSystem")._java_lang_class.isInstance(
            self._fs
        ):
            self._fs = self._fs.getRawFileSystem()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def modified_at(self, path: str) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """List the sorted names in ``folder`` that match a glob; empty if the folder is missing."""
        matches = self._fs.globStatus(self._path(join(folder, pattern))) or []
        return sorted(status.getPath().getName() for status in matches)

    def files_below(self, folder: str) -> dict[str, FileSnapshot]:
        """List files recursively, including hidden files, keyed by path relative to ``folder``."""
        files = {}
        for status in self._fs.listStatus(self._path(folder)):
            name = status.getPath().getName()
            if status.isDirectory():
                nested_files = self.files_below(join(folder, name))
                files |= {
                    join(name, path): snapshot
                    for path, snapshot in nested_files.items()
                }
            else:
                files[name] = FileSnapshot(
                    status.getLen(), status.getModificationTime()
                )
        return files

    def copy_file(self, source: str, target: str) -> None:
        """Copy a file to a new path, which may be on another file system."""
        source_path = self._path(source)
        target_path = self._path(target)
        target_fs = target_path.getFileSystem(self._conf)
        copy = self._hadoop_class("FileUtil").copy
        copy(self._fs, source_path, target_fs, target_path, False, self._conf)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file atomically."""
        with self.temporary_folder(posixpath.dirname(path)) as temp_folder:
            temp_path = join(temp_folder, "draft")
            with closing(self._fs.create(self._path(temp_path))) as stream:
                stream.write(content)
            self.replace_file(temp_path, path)

    def replace_file(self, source: str, target: str) -> None:
        """Atomically rename ``source`` to ``target``, replacing any existing file."""
        if self._fs.isDirectory(self._path(target)):
            raise IsADirectoryError(f"{target} is a folder")
        if not self._fs.rename(self._path(source), self._path(target)):
            self._rename_over(source, target)

    @contextmanager
    def new_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create and yield a uniquely named folder, deleting it if the block raises."""
        folder = join(parent, generate_unique_name(prefix))
        self.make_folder(folder)
        try:
            yield folder
        except BaseException:
            self._fs.delete(self._path(folder), True)
            raise

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary folder hidden from Spark's readers, and delete it on context exit."""
        with self.new_folder(parent, "_pending") as folder:
            yield folder
        self._fs.delete(self._path(folder), True)

    def folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        with self.new_folder(parent, prefix) as folder:
            self._path(folder).getFileSystem(self._conf).deleteOnExit(
                self._path(folder)
            )
        return folder

    def _rename_over(self, source: str, target: str) -> None:
        """Rename with overwrite, for file systems like HDFS that reject an existing target."""
        rename_enum = self._hadoop_class("Options$Rename")
        options = self._jvm.java.lang.reflect.Array.newInstance(
            rename_enum._java_lang_class, 1
        )
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop_class("FileContext").getFileContext(
            self._fs.getUri(), self._conf
        )
        context.rename(self._path(source), self._path(target), options)

    def _hadoop_class(self, name: str):
        return getattr(self._jvm, f"org.apache.hadoop.fs.{name}")
