"""Atomic writes to a folder on any file system that Spark supports.

Spark's overwrite mode deletes the old files before it writes new ones, so a job that fails
midway loses the table. Here every write goes to a new subfolder and is committed only once a
manifest references it::

    00000001-full-5f2c01ab/    superseded by the next full version
    00000002-full-90d1e7c4/    incomplete write, not in any manifest
    00000002-full-1b7ae302/    current full version
    00000003-part-c4410d9e/    incremental version on top of it
    _log/0/3.json              latest manifest, listing the two current versions

Manifests are numbered consecutively, so finding the latest takes a few existence checks and no
directory listing. Nothing is deleted or overwritten. A folder supports one writer at a time and
any number of readers.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession

# Number of recent labelled writes tracked for idempotency. A stream replays only its last batch.
MAX_RETAINED_LABELS = 16

_FOLDER_PATTERN = re.compile(r"(\d{8,})-(?:full|part)-[0-9a-f]{8}")
_LABEL_PATTERN = re.compile(r"[\w.-]+", re.ASCII)


@dataclass(frozen=True)
class Version:
    """A table version. ``additions`` counts its incremental writes, and is 0 for a full version."""

    number: int
    folder: str
    label: str | None
    additions: int

    @property
    def full(self) -> bool:
        return self.additions == 0


@dataclass(frozen=True)
class Manifest:
    """A commit log entry listing current versions, recent labelled versions and catalog names."""

    number: int = 0
    current: Sequence[Version] = ()
    labelled: Sequence[Version] = ()
    names: Sequence[str] = ()


class VersionedFolder:
    """Manages the numbered versions and the commit log under a base path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._seen = Manifest()

    def commit(
        self,
        write_fn: Callable[[str], None],
        *,
        full: bool,
        label: str | None = None,
        folds: Sequence[Version] = (),
    ) -> Version:
        """Call ``write_fn`` with the path of a new version, then commit that version.

        A ``full`` version replaces all current versions. An incremental version is appended and
        replaces only the versions it compacts, given in ``folds``.
        """
        if label and not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-': {label!r}"
            )
        previous = self.manifest()
        number = previous.number + 1
        folder = f"{number:08d}-{'full' if full else 'part'}-{uuid.uuid4().hex[:8]}"
        additions = 0 if full else max(sum(version.additions for version in folds), 1)
        version = Version(number, folder, label, additions)
        write_fn(self.path_of(version))

        retained = [] if full else [v for v in previous.current if v not in folds]
        labelled = (
            [*previous.labelled, version][-MAX_RETAINED_LABELS:]
            if label
            else previous.labelled
        )
        self._publish(Manifest(number, [*retained, version], labelled, previous.names))
        return version

    def add_name(self, name: str) -> None:
        """Record a catalog name for the table in the manifest."""
        previous = self.manifest()
        if name not in previous.names:
            self._publish(
                replace(
                    previous, number=previous.number + 1, names=[*previous.names, name]
                )
            )

    def path_of(self, version: Version) -> str:
        return f"{self.path}/{version.folder}"

    def contains(self, version: Version, name: str) -> bool:
        """Return whether the version contains a file or folder with this name."""
        return self._files.exists(self._hadoop_path(f"{self.path_of(version)}/{name}"))

    def labelled(self, label: str) -> Version | None:
        """Return the latest tracked version with this label, or ``None``."""
        return next(
            (v for v in reversed(self.manifest().labelled) if v.label == label), None
        )

    def current(self) -> list[Version]:
        """Return the latest full version and the incremental versions after it, oldest first."""
        return list(self.manifest().current)

    def superseded(self) -> list[str]:
        """Return the paths of replaced and incomplete versions. No other method lists files."""
        manifest = self.manifest()
        referenced = {
            version.folder for version in (*manifest.current, *manifest.labelled[-1:])
        }
        entries = (
            self._files.listStatus(self._hadoop_path(self.path))
            if manifest.number
            else []
        )
        matches = (
            _FOLDER_PATTERN.fullmatch(entry.getPath().getName()) for entry in entries
        )
        return sorted(
            f"{self.path}/{match[0]}"
            for match in matches
            if match and match[0] not in referenced and int(match[1]) <= manifest.number
        )

    def manifest(self) -> Manifest:
        """Return the latest manifest, using an exponential search from the cached one."""
        number, step = self._seen.number, 1
        while self._files.exists(self._log_entry(number + step)):
            number, step = number + step, 2 * step
        while step := step // 2:
            number += step * self._files.exists(self._log_entry(number + step))
        if number != self._seen.number:
            with closing(self._files.open(self._log_entry(number))) as stream:
                data = json.loads(stream.readAllBytes())
            current, labelled = (
                [Version(**v) for v in data[k]] for k in ("current", "labelled")
            )
            self._seen = Manifest(number, current, labelled, data["names"])
        return self._seen

    def _publish(self, manifest: Manifest) -> None:
        manifest_path = self._log_entry(manifest.number)
        temp_path = manifest_path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(asdict(manifest)).encode())
        if self._files.exists(manifest_path) or not self._files.rename(
            temp_path, manifest_path
        ):
            raise RuntimeError(f"another writer changed {self.path} meanwhile")
        self._seen = manifest

    def _log_entry(self, number: int):
        return self._hadoop_path(f"{self.path}/_log/{number // 1000}/{number}.json")
