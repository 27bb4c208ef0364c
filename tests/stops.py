"""Fault injection helpers that simulate a job crashing before commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from cohortflow.sources.versions import VersionedFolder


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_while_writing(table: str) -> Iterator[None]:
    """Fail every write to ``table`` after its files are written but before the commit completes."""
    original_commit = VersionedFolder.commit

    def failing_commit(folder, write, **options):
        def write_then_fail(path: str) -> None:
            write(path)
            if folder.path.endswith(f"/{table}"):
                raise Stopped(table)

        return original_commit(folder, write_then_fail, **options)

    with mock.patch.object(VersionedFolder, "commit", failing_commit):
        yield
