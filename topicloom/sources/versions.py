"""Versioned folders for replacing data atomically without overwriting files.

Spark's overwrite mode deletes the old data before writing the new, so an interrupted job loses
both. Instead, each write goes to a new numbered subfolder and is committed by writing a marker
file. Readers use the latest subfolder with a commit marker.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from topicloom.sources.storage import Storage, join

COMMIT_MARKER = "_COMMITTED"
_VERSION_DIGITS = 8
VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS + "-*"
_VISIBLE_FILES_GLOB = "[!_.]*"


@dataclass(frozen=True)
class Version:
    """A single version of a folder.

    ``notes`` is metadata stored in the commit marker, so it commits atomically with the data.
    """

    path: str
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class VersionedFolder:
    """A single-writer folder whose entire contents are replaced atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.storage = Storage(spark, path)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if nothing has been committed."""
        for name in reversed(self.version_names()):
            marker = join(self.path, name, COMMIT_MARKER)
            if self.storage.exists(marker):
                return Version(
                    join(self.path, name), json.loads(self.storage.read_text(marker))
                )
        return None

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"No finished write in {self.path}")
        return version

    def version_names(self) -> list[str]:
        """List all version names, including uncommitted ones, oldest first."""
        return self.storage.names(self.path, VERSION_GLOB)

    def require_vacant(self) -> None:
        """Raise ``FileExistsError`` if the folder has a committed version or other visible data."""
        unversioned = set(self.storage.names(self.path, _VISIBLE_FILES_GLOB)) - set(
            self.version_names()
        )
        if unversioned or self.latest():
            raise FileExistsError(f"{self.path} is in use; ask for it to be replaced")

    @contextmanager
    def draft(self, **metadata: Any) -> Iterator[Version]:
        """Yield a new uncommitted version, which readers ignore until ``commit`` is called."""
        version_numbers = [
            int(name[1 : 1 + _VERSION_DIGITS]) for name in self.version_names()
        ]
        prefix = f"v{max(version_numbers, default=0) + 1:0{_VERSION_DIGITS}d}"
        with self.storage.new_folder(self.path, prefix) as path:
            yield Version(path, metadata)

    def commit(self, version: Version) -> None:
        """Write the commit marker, making ``version`` visible to readers."""
        self.storage.write_text(
            join(version.path, COMMIT_MARKER), json.dumps(version.notes)
        )

    @contextmanager
    def new_version(self, **metadata: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block succeeds."""
        with self.draft(**metadata) as version:
            yield version
        self.commit(version)


def resolve_current_path(spark: SparkSession, location: str) -> str:
    """Return the path of the current version, or ``location`` itself if it is unversioned."""
    folder = VersionedFolder(spark, location)
    return folder.current().path if folder.version_names() else location
