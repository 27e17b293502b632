"""Find stored data that is no longer read. Deletion is left to the lake owner."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.sources.literal import create_literal_df
from topicloom.sources.published import PublishedFolder
from topicloom.sources.storage import join
from topicloom.sources.versions import VersionedFolder


def superseded_versions(spark: SparkSession, location: str) -> DataFrame:
    """List the ``path`` and ``bytes`` of each superseded version of an output.

    Excludes the base of the current version and any write in progress.
    An old model may still be pinned by a stream.
    """
    history = PublishedFolder(spark, location).history
    folder = history if history.latest() else VersionedFolder(spark, location)
    current = folder.current()
    older_versions = [name for name in folder.version_names() if name < current.name]
    paths = [
        join(folder.path, name)
        for name in older_versions
        if name != current.notes.get("base")
    ]
    sizes = [(path, folder.storage.size(path)) for path in paths]
    return create_literal_df(spark, "path string, bytes bigint", sizes)
