"""Manifest of the landing files copied into each version of a published folder.

The manifest is an append-only Parquet table stored alongside the versions. Rows are written before
their version is committed and apply only while it is visible, so rows from an aborted or
superseded copy are ignored.
"""

from pyspark.sql import DataFrame, SparkSession

from topicloom.sources.landing import FILE_METADATA_SCHEMA
from topicloom.sources.literal import create_literal_df
from topicloom.sources.parquet import add_parquet_files
from topicloom.sources.published import PublishedFolder
from topicloom.sources.storage import FileSnapshot, join

_MANIFEST_SCHEMA = f"{FILE_METADATA_SCHEMA}, version string"
# Each append would otherwise overwrite the previous append's ``_SUCCESS`` file.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class CopiedFileManifest:
    """Tracks the landing files that have been copied into ``folder``."""

    def __init__(self, spark: SparkSession, folder: PublishedFolder):
        self._spark, self._folder = spark, folder
        self._path = join(folder.history.path, "copied_files")

    def current(self) -> DataFrame:
        """Return file ``path``, ``size``, ``modified_at`` and ``version`` for visible versions."""
        manifest = create_literal_df(self._spark, _MANIFEST_SCHEMA, self._in_marker())
        if self._folder.history.storage.exists(self._path):
            manifest = manifest.union(
                self._spark.read.schema(_MANIFEST_SCHEMA).parquet(self._path)
            )
        visible_versions = create_literal_df(
            self._spark, "version string", zip(self._folder.shown())
        )
        return manifest.join(visible_versions, "version", "semi")

    def add(self, files: dict[str, FileSnapshot], version: str) -> None:
        """Record the source files of a version that is about to be committed."""
        rows = self._in_marker() + [
            (path, *metadata, version) for path, metadata in files.items()
        ]
        if rows:
            entries = create_literal_df(self._spark, _MANIFEST_SCHEMA, rows)
            add_parquet_files(
                entries.coalesce(1), self._path, **_NO_SUCCESS_MARKER_OPTIONS
            )

    def _in_marker(self) -> list[tuple]:
        """Return legacy entries from the commit marker. The next commit migrates them here."""
        latest = self._folder.history.latest()
        if not latest or not isinstance(versions := latest.notes["shown"], dict):
            return []
        return [
            (path, *metadata, name)
            for name in versions
            for path, metadata in versions[name].items()
        ]
