"""Versioned job outputs with atomic publishing.

Each run writes to a new numbered folder and commits by writing a manifest last. Readers use the
newest folder that has a manifest. A rerun therefore supersedes the previous output, an interrupted
run has no visible effect, and output from earlier runs is never deleted.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from riskloom.errors import ConcurrentWriteError, MissingInputError
from riskloom.storage import filesystem

_CLAIM_FILE = "_claimed"
_MANIFEST_FILE = "_manifest.json"
_VERSION_DIGITS = 8


@dataclass(frozen=True)
class Version:
    """The output folder of one run. The metadata in ``notes`` is saved as its manifest."""

    folder: str
    notes: dict[str, Any] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the path of the named table in this version."""
        return f"{self.folder}/{name}"


class VersionedFolder:
    """A versioned output folder that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def is_in_use(self) -> bool:
        """Return whether any version folder exists, including unpublished ones."""
        return bool(self._numbers())

    def history(self) -> Iterator[Version]:
        """Yield the published versions, newest first."""
        for version_number in self._numbers():
            manifest_path = f"{self._folder(version_number)}/{_MANIFEST_FILE}"
            if filesystem.exists(self.spark, manifest_path):
                metadata = json.loads(filesystem.read_bytes(self.spark, manifest_path))
                yield Version(self._folder(version_number), metadata)

    def latest(self) -> Version | None:
        """Return the latest published version, or ``None`` if there is none."""
        return next(self.history(), None)

    def current(self) -> Version:
        """Return the latest published version, raising ``MissingInputError`` if there is none."""
        version = self.latest()
        if version is None:
            raise MissingInputError(f"nothing has been published under {self.root}")
        return version

    @contextmanager
    def publish(self) -> Iterator[Version]:
        """Yield an empty version to write to, and publish it if the ``with`` block succeeds."""
        previous_version = self.latest()
        version_number = max(self._numbers(), default=0) + 1
        while not filesystem.create_if_absent(
            self.spark, f"{self._folder(version_number)}/{_CLAIM_FILE}"
        ):
            version_number += 1
        version = Version(filesystem.own(self._folder(version_number)))
        yield version
        if self.latest() != previous_version:
            raise ConcurrentWriteError(
                f"another run published to {self.root} in the meantime"
            )
        filesystem.write_text(
            self.spark,
            version.path(_MANIFEST_FILE),
            json.dumps(version.notes, indent=2),
        )

    @contextmanager
    def replace(self) -> Iterator[Version]:
        """Like :meth:`publish`, but for output read by external tools that ignore manifests.

        After publishing, earlier versions written by this library are hidden with a leading dot, so
        readers of the folder see only one copy. Nothing is deleted, and other files are left untouched.
        """
        with self.publish() as version:
            yield version
        for folder in map(self._folder, self._numbers()):
            if folder < version.folder and filesystem.exists(
                self.spark, f"{folder}/{_CLAIM_FILE}"
            ):
                filesystem.rename(
                    self.spark, folder, f"{self.root}/.{folder.rpartition('/')[2]}"
                )

    def expire_own(self, older_than: Version) -> None:
        """Delete the versions written by this run that precede ``older_than``."""
        filesystem.remove_owned_folders(
            self.spark, lambda folder: self._folder(0) <= folder < older_than.folder
        )

    def _numbers(self) -> list[int]:
        names = filesystem.list_matching_names(
            self.spark, f"{self.root}/v{'[0-9]' * _VERSION_DIGITS}"
        )
        return sorted((int(name[1:]) for name in names), reverse=True)

    def _folder(self, version_number: int) -> str:
        return f"{self.root}/v{version_number:0{_VERSION_DIGITS}d}"
