"""Versioned output directories with atomic publishing.

Each run writes a new numbered subdirectory and adds a publish marker as its final step. Readers use the
latest published version. A rerun therefore replaces the outputs without duplicating them, a failed run
leaves the previous version current, and the record IDs of an earlier export remain available
for results that were calculated from it. Concurrent writers to the same root are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from hearthline.sources.filesystem import FileSystem

PUBLISHED_MARKER = "_PUBLISHED"
NOTES_FILE = "_notes.json"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


@dataclass(frozen=True)
class Version:
    """The output directory of one run, with a subdirectory per table."""

    number: int
    path: str

    def table(self, name: str) -> str:
        """Return the path of table ``name`` in this version."""
        return f"{self.path}/{name}"


@dataclass(frozen=True)
class Draft(Version):
    """An unpublished version that is being written. The metadata in ``notes`` is stored with it as JSON."""

    notes: dict[str, Any]


class VersionedFolder:
    """Lists and publishes the versions under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)

    def newest_first(self, before: int | None = None) -> Iterator[Version]:
        """Yield published versions in descending order, optionally only those numbered below ``before``."""
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self._files.children(self.root))
        )
        versions = [
            Version(int(match[1]), f"{self.root}/{match[0]}") for match in matches
        ]
        for version in sorted(
            versions, key=lambda version: version.number, reverse=True
        ):
            if (before is None or version.number < before) and self._files.exists(
                version.table(PUBLISHED_MARKER)
            ):
                yield version

    def latest(self, before: int | None = None) -> Version | None:
        """Return the latest published version, or ``None`` if there is none."""
        return next(self.newest_first(before), None)

    def current(self) -> Version:
        """Return the latest published version, raising :class:`FileNotFoundError` if there is none."""
        if (version := self.latest()) is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return version

    def has_reached(self, number: int) -> bool:
        """Return whether version ``number`` or a later one has been published."""
        latest = self.latest()
        return latest is not None and latest.number >= number

    def notes(self, version: Version) -> dict[str, Any]:
        """Read the metadata recorded when ``version`` was published."""
        return json.loads(self._files.read_text(version.table(NOTES_FILE)))

    @contextmanager
    def publish(self, number: int | None = None, **metadata: Any) -> Iterator[Draft]:
        """Yield a draft version to write to, and publish it if the block exits without an exception."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 0
        draft = Draft(
            number, f"{self.root}/v{number:06d}-{uuid.uuid4().hex[:8]}", metadata
        )
        yield draft
        self._files.create_text(
            draft.table(NOTES_FILE), json.dumps(draft.notes, indent=2)
        )
        self._files.create_text(draft.table(PUBLISHED_MARKER), "")
