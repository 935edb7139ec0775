"""Atomic publishing of versioned datasets on plain files.

Data is staged in a new folder that is invisible to readers. Publishing commits one small manifest
that lists the folders to read, so readers see either the old version or the new one, never a
partial write. Published files are immutable, and earlier versions stay readable.

    <path>/versions/0000000003.json
    <path>/data/v3-<label>-<unique>/...
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.folders import Folder


class NothingPublishedError(LookupError):
    """The location has no published version yet."""


class ConcurrentPublishError(RuntimeError):
    """Another writer published after this draft was created."""


@dataclass(frozen=True)
class Version:
    """A published snapshot: its data folders, oldest first, and its commit metadata (``notes``).

    Metadata carries over to later versions until it is overwritten. Jobs store their progress in
    it, so that progress is committed atomically with the data.
    """

    number: int
    folders: tuple[str, ...]
    notes: Mapping[str, Any]


UNPUBLISHED = Version(0, (), {})


def _version_filename(number: int) -> str:
    return f"{number:010d}.json"


class Publication:
    """A versioned dataset at a storage location. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)
        self.data = self.root / "data"
        self.versions = self.root / "versions"

    def latest(self) -> Version:
        """Return the latest version, or ``UNPUBLISHED`` if there is none."""
        number = self._latest_number()
        return self.version(number) if number else UNPUBLISHED

    def current(self) -> Version:
        """Return the latest version; raise ``NothingPublishedError`` if there is none."""
        version = self.latest()
        if version is UNPUBLISHED:
            raise NothingPublishedError(
                f"nothing has been published at {self.root.path}"
            )
        return version

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._has(1)

    def version(self, number: int) -> Version:
        """Load a version by number. Numbering starts at 1."""
        manifest = json.loads(self.versions.read_text(_version_filename(number)))
        return Version(number, tuple(manifest["folders"]), manifest["notes"])

    def current_folder(self) -> Folder:
        """Return the data folder added by the latest version."""
        return self.data / self.current().folders[-1]

    def draft(self) -> Draft:
        """Create a draft of the next version."""
        return Draft(self)

    def drafts(self, label: str) -> list[str]:
        """Return the names of unpublished data folders with this label, from any run."""
        matching_names = [name for name in self.data.names() if f"-{label}-" in name]
        return [name for name in matching_names if not self._is_published(name)]

    def discard_own_drafts(self, label: str) -> None:
        """Delete the ``drafts`` with this label that were created by this run."""
        for folder in self.data.own_children(f"-{label}"):
            if not self._is_published(folder.name):
                folder.remove()

    def unused_folders(self, keep_versions: int | None = None) -> list[str]:
        """Return paths of data folders not referenced by the latest ``keep_versions`` versions.

        By default all versions are retained, so only drafts of running or killed processes are
        returned. Nothing is deleted: cleaning up other runs' output is up to the storage owner.
        """
        last = self._latest_number()
        first = 1 if keep_versions is None else max(1, last - max(keep_versions, 1) + 1)
        referenced = {
            name
            for number in range(first, last + 1)
            for name in self.version(number).folders
        }
        return [
            f"{self.data.path}/{name}"
            for name in self.data.names()
            if name not in referenced
        ]

    def _is_published(self, folder_name: str) -> bool:
        number = int(folder_name.partition("-")[0].removeprefix("v"))
        return self._has(number) and folder_name in self.version(number).folders

    def _has(self, number: int) -> bool:
        return (self.versions / _version_filename(number)).exists()

    def _latest_number(self) -> int:
        """Binary search the contiguous versions to avoid listing a stream's thousands of manifests."""
        low, high = 0, 1
        while self._has(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has(mid) else (low, mid)
        return low


def find_publications(folder: Folder, max_depth: int = 3) -> Iterator[Publication]:
    """Yield the publications at ``folder`` or up to ``max_depth`` levels below it."""
    publication = Publication(folder.spark, folder.path)
    if publication.exists():
        yield publication
    elif max_depth:
        for name in folder.names():
            if folder.file_stamp(name) is None:
                yield from find_publications(folder / name, max_depth - 1)


class Draft:
    """A staged, uncommitted version.

    Unless published, it is discarded when its ``with`` block or the application exits.
    """

    def __init__(self, publication: Publication, label: str = "change"):
        self._publication = publication
        self.base = publication.latest()
        self.folder = publication.data.make_child(f"v{self.base.number + 1}-{label}")
        self.folder.remove_at_exit()
        self._may_be_published = False

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def path(self, name: str) -> str:
        """Return the staging path for a named output of this version."""
        return f"{self.folder.path}/{name}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Stage a named output as Parquet and return a DataFrame that reads from it."""
        return self.folder.store(df, name)

    def publish(self, **notes: Any) -> Version:
        """Commit the draft as the current version."""
        return self._publish((), notes)

    def discard(self) -> None:
        """Delete the staged data, unless a manifest may reference it."""
        if not self._may_be_published:
            self.folder.remove()

    def _publish(
        self, base_folders: Sequence[str], notes: Mapping[str, Any]
    ) -> Version:
        if not self.folder.exists():
            raise ConcurrentPublishError(
                f"{self.folder.path} was discarded by a later attempt"
            )
        version = Version(
            self.base.number + 1,
            (*base_folders, self.folder.name),
            {**self.base.notes, **notes},
        )
        filename = _version_filename(version.number)
        manifest = {"folders": version.folders, "notes": version.notes}
        self.folder.write_text(filename, json.dumps(manifest))
        # A rename can succeed and still report a failure, so the data must be retained from here on.
        self._may_be_published = True
        self.folder.keep_at_exit()
        try:
            self.folder.hand_over(filename, self._publication.versions)
        except FileExistsError as exc:
            self._may_be_published = False
            raise ConcurrentPublishError(
                f"{exc} was published by another writer"
            ) from exc
        return version
