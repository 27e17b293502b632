"""Output folder layouts, shared so that each job can locate its upstream outputs."""

from dataclasses import dataclass, fields
from typing import Self

from topicloom.sources.storage import join


@dataclass(frozen=True)
class _FolderLayout:
    @classmethod
    def at(cls, folder: str) -> Self:
        """Create a layout that maps each field to the subfolder of ``folder`` with that name."""
        return cls(*[join(folder, field.name) for field in fields(cls)])


@dataclass(frozen=True)
class Lake(_FolderLayout):
    """Paths of the ingested data: posts as Parquet, database tables as quoted text."""

    posts: str
    posttypes: str
    users: str


@dataclass(frozen=True)
class Workspace(_FolderLayout):
    """Output paths of an end-to-end pipeline run."""

    lake: str
    staging: str
    checkpoint: str
    model: str
    scores: str
    report: str
    runs: str
