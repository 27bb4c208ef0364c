"""Spark catalog views that track the current version of a stored table.

Each is a permanent view over the table's current directories, visible to all sessions in the
application and to any application that shares its metastore.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources.versions import VersionedFolder

_UNQUOTED_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*){0,2}", re.ASCII)


class SqlNames:
    """Manage a table's catalog views. ``definition`` returns the SQL query for its current data."""

    def __init__(
        self,
        spark: SparkSession,
        versions: VersionedFolder,
        definition: Callable[[], str],
    ) -> None:
        self._spark = spark
        self._versions = versions
        self._definition = definition

    def add(self, name: str) -> DataFrame:
        if not _UNQUOTED_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"not a plain table name: {name!r}")
        self._point(name)
        self._versions.add_name(name)
        return self._spark.table(name)

    def refresh(self) -> None:
        """Refresh views, skipping any dropped or reassigned to another table. Call after writes."""
        catalog = self._spark.catalog
        for name in self._versions.manifest().names:
            if (
                catalog.tableExists(name)
                and catalog.getTable(name).description == self._owner
            ):
                self._point(name)

    @property
    def _owner(self) -> str:
        return f"stored at {self._versions.path}"

    def _point(self, name: str) -> None:
        comment = self._owner.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT '{comment}' AS {self._definition()}"
        )


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
