"""Publish a table's current data files to a plain folder that any tool can read.

Files are staged in a version under the sibling ``_history`` folder and published only after that
version is committed. Superseded files are first moved back to their original versions, so rows
are never duplicated. If a run is interrupted, the next run completes the pending moves.
"""

import posixpath
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from topicloom.sources.storage import join
from topicloom.sources.versions import VERSION_GLOB, Version, VersionedFolder

HISTORY_FOLDER = "_history"
_PART_FILE_PREFIX = "part-"


class PublishedFolder:
    """A single-writer output folder at ``path``. Unmanaged files are left untouched."""

    def __init__(self, spark: SparkSession, path: str):
        parent, name = posixpath.split(path.rstrip("/"))
        self.path = path
        self.history = VersionedFolder(spark, join(parent, HISTORY_FOLDER, name))
        self._storage = self.history.storage

    def shown(self) -> list[str]:
        """Return the names of the versions that the latest commit marks as published."""
        latest = self.history.latest()
        return list(latest.notes["shown"]) if latest else []

    @contextmanager
    def update(self, retained_versions: Iterable[str] = ()) -> Iterator[str]:
        """Yield a staging folder, then publish only its files and those of ``retained_versions``."""
        with self.history.new_version() as version:
            version.notes["shown"] = [*retained_versions, version.name]
            yield version.path
        self.settle()

    def settle(self) -> None:
        """Reconcile the folder's contents with the latest committed version."""
        self._storage.make_folder(self.path)
        if latest := self.history.latest():
            self._retire_all_but(set(latest.notes["shown"]))
            self._show(latest)

    def _retire_all_but(self, retained_versions: Iterable[str]) -> None:
        for name in self._storage.names(
            self.path, f"{_PART_FILE_PREFIX}{VERSION_GLOB}"
        ):
            version_name = name.removeprefix(_PART_FILE_PREFIX).partition(".")[0]
            if version_name not in retained_versions:
                version_path = join(self.history.path, version_name)
                self._storage.make_folder(version_path)
                self._storage.replace_file(
                    join(self.path, name), join(version_path, name)
                )

    def _show(self, version: Version) -> None:
        for name in self._storage.names(version.path, f"{_PART_FILE_PREFIX}*"):
            published_name = name.replace(
                _PART_FILE_PREFIX, f"{_PART_FILE_PREFIX}{version.name}."
            )
            self._storage.replace_file(
                join(version.path, name), join(self.path, published_name)
            )
