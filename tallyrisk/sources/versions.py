"""Named, immutable versions of a dataset or model, such as `training_set/v1.0`."""

import itertools
import re
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tallyrisk.sources.store import TableStore


class VersionRegistry:
    """Tracks the published versions under a root folder and which one is current.

    Each version is written to its own subfolder before it is registered, so readers never see
    partial output from an interrupted job.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._index = TableStore(spark, root)

    @property
    def names(self) -> list[str]:
        """The published version names, oldest first."""
        return self._index.notes.get("versions", [])

    @property
    def current(self) -> str | None:
        """The default version for readers that do not specify one."""
        return self._index.notes.get("current")

    def open(self, version: str | None = None) -> TableStore:
        """Open the given version, defaulting to the current one."""
        return self._store(self._published(version or self.current))

    def free_names(self) -> Iterator[str]:
        """Generate version names (`v1.0`, `v1.1`, ...), skipping those already published."""
        return (
            name for n in itertools.count() if (name := f"v1.{n}") not in self.names
        )

    def draft(self, version: str | None = None) -> TableStore:
        """Return a store for writing a new version, defaulting to the first available name."""
        version = version or next(self.free_names())
        if version in self.names:
            raise FileExistsError(f"{self._index.root} already has a version {version}")
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", version):
            raise ValueError(f"{version!r} cannot name a folder")
        return self._store(version)

    def publish(self, draft: TableStore, **notes) -> str:
        """Register a completed draft with its metadata and UTC creation time, making it current."""
        created_at = datetime.now(timezone.utc).replace(tzinfo=None)
        version = draft.root.rpartition("/")[2]
        draft.commit(version=version, created_at=created_at.isoformat(), **notes)
        self._index.commit(versions=[*self.names, version], current=version)
        return version

    def roll_back(self, version: str) -> None:
        """Make a published version current. Later versions remain readable by name."""
        self._index.commit(current=self._published(version))

    def _published(self, version: str | None) -> str:
        if version not in self.names:
            raise LookupError(f"{self._index.root} has no version {version or 'yet'}")
        return version

    def _store(self, version: str) -> TableStore:
        return TableStore(self._index.spark, f"{self._index.root}/{version}")
