"""Inject a failure after a job writes a table but before it publishes it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from hearthline.sources.filesystem import FileSystem
from hearthline.sources.versions import PUBLISHED_MARKER


class Interrupted(Exception):
    """Raised by tests to simulate a job interruption."""


@contextmanager
def interrupt_publishing(part_of_path: str) -> Iterator[None]:
    original_create_text = FileSystem.create_text

    def create_text_or_raise(fs: FileSystem, path: str, text: str) -> None:
        if part_of_path in path and path.endswith(PUBLISHED_MARKER):
            raise Interrupted(path)
        original_create_text(fs, path, text)

    with patch.object(FileSystem, "create_text", create_text_or_raise):
        yield
