"""Versioned Parquet tables that support overwrite, append and upsert.

A write can include a ``label``, such as a build ID or micro-batch ID, as an idempotency key.
A write that repeats a recent label is skipped, which makes restarts and batch replays safe.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.operators.skew import is_broadcastable, find_existing_keys
from cohortflow.sources.sql_names import SqlNames, quoted
from cohortflow.sources.versions import Version, VersionedFolder

# Compaction threshold: roughly the maximum number of versions that a read has to scan.
COMPACT_AFTER = 50

# Subfolder of an applied change set that lists the keys it updates or deletes in the latest full
# version. The leading underscore makes Spark skip it when scanning the change set itself.
_REPLACED_KEYS_PATH = "_replaced/keys"


def table_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's codec, or Zstandard since old versions stay on disk."""
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return rows.write.option("compression", codec)


class Table:
    """A versioned table that supports full overwrites and appends."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        """If ``schema`` is given, reads return an empty DataFrame until the first write."""
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._names = SqlNames(
            spark, self.versions, lambda: self._sql(self._existing_versions())
        )

    def exists(self) -> bool:
        return bool(self.versions.current())

    def holds(self, label: str | None) -> bool:
        """Return whether the latest write was committed with this label."""
        return bool(label) and any(
            v.label == label for v in self.versions.current()[-1:]
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        if self._schema is not None and not self.exists():
            return self.spark.createDataFrame([], self._schema).limit(0)
        return self._combine(self._existing_versions())

    def read_newest(self) -> DataFrame:
        """Read the latest version, which may also include rows from earlier writes."""
        return (
            self._scan(self._existing_versions()[-1:]) if self.exists() else self.read()
        )

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from it, and return the result.

        The write is skipped if the latest version already has this label.
        """
        if not self.holds(label):
            self.versions.commit(table_writer(rows).parquet, full=True, label=label)
            self._schema = rows.schema
        self._names.refresh()
        return self.read()

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` and read them back. A repeated label returns the original write."""
        rows = self._conformed(rows)
        if len(self.versions.current()) > COMPACT_AFTER:
            self._fold_small_additions()
        return self._scan([self._add(rows, label)])

    def is_fragmented(self) -> bool:
        """Return whether the number of accumulated writes exceeds the compaction threshold."""
        return sum(max(v.additions, 1) for v in self.versions.current()) > COMPACT_AFTER

    def compact(self) -> DataFrame:
        """Rewrite the table as one full version with the same content."""
        return self.replace(self.read())

    def register(self, name: str) -> DataFrame:
        """Register the table in the catalog as ``name``. Every later write refreshes the entry."""
        return self._names.add(name)

    def superseded(self) -> list[str]:
        """Return the unreferenced version folders, which a retention policy may remove."""
        return self.versions.superseded()

    def _existing_versions(self) -> list[Version]:
        if versions := self.versions.current():
            return versions
        raise FileNotFoundError(f"no complete table at {self.versions.path}")

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Reorder columns to match the table, rejecting schema mismatches that would corrupt it."""
        if self._schema is None:
            self._schema = (self.read() if self.exists() else rows).schema
        expected = {
            column.name: column.dataType.simpleString() for column in self._schema
        }
        if dict(rows.dtypes) != expected:
            raise ValueError(
                f"{self.versions.path} has {expected}, not {dict(rows.dtypes)}"
            )
        return rows.select(*expected)

    def _add(self, rows: DataFrame, label: str | None) -> Version:
        existing_version = self.versions.labelled(label) if label else None
        write_fn = table_writer(rows).parquet
        version = existing_version or self.versions.commit(
            write_fn, full=False, label=label
        )
        self._names.refresh()
        return version

    def _fold_small_additions(self) -> None:
        """Compact recent versions, stopping at one with more writes than all later ones combined.

        Each row is rewritten about once per doubling of the table, so old data is rarely touched.
        """
        to_compact: list[Version] = []
        for version in reversed(self.versions.current()):
            is_larger = len(to_compact) > 1 and version.additions > sum(
                v.additions for v in to_compact
            )
            if version.full or is_larger:
                break
            to_compact.append(version)
        if len(to_compact) > 1:
            writer = table_writer(self._scan(to_compact).hint("rebalance"))
            self.versions.commit(writer.parquet, full=False, folds=to_compact)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(*map(self.versions.path_of, versions))

    def _combine(self, versions: Sequence[Version]) -> DataFrame:
        return self._scan(versions)

    def _sql(self, versions: Sequence[Version]) -> str:
        """Build the SQL query that reads the table from the given versions."""
        return f"SELECT * FROM {self._in_sql(versions)}"

    def _in_sql(self, versions: Sequence[Version], *subfolder: str) -> str:
        """Build a single SQL relation over versions that share a schema, or a subfolder of each."""
        folder_glob = "{" + ",".join(version.folder for version in versions) + "}"
        return (
            f"parquet.{quoted('/'.join([self.versions.path, folder_glob, *subfolder]))}"
        )


class _MergeOnReadTable(Table):
    """A table that stores upserts as incremental versions and merges them by ``key`` on read."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        raise TypeError("appending could repeat a key; use upsert")

    def _store_upsert(self, rows: DataFrame, label: str | None) -> None:
        self._add(rows, label)
        if self.is_fragmented():
            self.compact()

    def _combine(self, versions: Sequence[Version]) -> DataFrame:
        return (
            self._scan(versions)
            if versions[-1].full
            else self.spark.sql(self._sql(versions))
        )


class KeyedTable(_MergeOnReadTable):
    """A table with one row per key, where an upsert writes only the changed rows."""

    def upsert(
        self,
        rows: DataFrame,
        label: str | None = None,
        delete_when: Column | bool = False,
    ) -> None:
        """Insert, update or delete rows by key. Keys in ``rows`` must be unique and non-null."""
        delta = self._marked(rows, self._conformed(rows).columns, F.lit(delete_when))
        self._store_upsert(delta, label)

    def apply(self, changes: DataFrame) -> None:
        """Upsert changes, one per key, deleting rows whose ``change_type`` is ``deleted``.

        Keys that already exist are looked up once and saved with the change set. Reads then
        anti-join against only those keys, regardless of how many rows were inserted.
        """
        if changes.isEmpty():
            return
        columns = self._conformed(changes.drop("change_type")).columns
        full_versions = [version for version in self.versions.current() if version.full]

        def write_changes(path: str) -> None:
            delta = self._marked(changes, columns, F.col("change_type") == "deleted")
            table_writer(delta).parquet(path)
            if full_versions:
                replaced_keys = find_existing_keys(
                    self._scan(full_versions), changes, self.key
                )
                replaced_keys.write.parquet(f"{path}/{_REPLACED_KEYS_PATH}")

        self.versions.commit(write_changes, full=False)
        self._names.refresh()
        if self.is_fragmented():
            self.compact()

    def read_parts(self) -> tuple[DataFrame, DataFrame]:
        """Return the unchanged rows of the latest full version and the rows upserted since."""
        versions = self.versions.current()
        if len(versions) > 1 and versions[0].full:
            unchanged_sql = self._kept_sql(versions)
            upserted_sql = self._upserted_sql(versions[1:])
            return self.spark.sql(unchanged_sql), self.spark.sql(upserted_sql)
        rows = self.read()
        return (
            (rows, rows.limit(0))
            if versions and versions[0].full
            else (rows.limit(0), rows)
        )

    def _marked(
        self, rows: DataFrame, columns: Sequence[str], is_deleted: Column
    ) -> DataFrame:
        version_col = (
            F.lit(self.versions.manifest().number).cast("bigint").alias("_version")
        )
        return rows.select(
            *columns, is_deleted.eqNullSafe(True).alias("_deleted"), version_col
        )

    def _sql(self, versions: Sequence[Version]) -> str:
        if versions[-1].full:
            return super()._sql(versions)
        if not versions[0].full:
            return self._upserted_sql(versions)
        return (
            f"{self._upserted_sql(versions[1:])} UNION ALL {self._kept_sql(versions)}"
        )

    def _upserted_sql(self, upserts: Sequence[Version]) -> str:
        """Build a query for the latest row per key, excluding deleted keys."""
        latest_sql = self._in_sql(upserts)
        if len(upserts) > 1 or not self.versions.contains(
            upserts[0], _REPLACED_KEYS_PATH
        ):
            latest_sql = f"""(
                SELECT newest.* FROM (
                    SELECT max_by(struct(*), _version) AS newest
                    FROM {latest_sql} GROUP BY {", ".join(map(quoted, self.key))}))"""
        return (
            f"SELECT * EXCEPT (_deleted, _version) FROM {latest_sql} WHERE NOT _deleted"
        )

    def _kept_sql(self, versions: Sequence[Version]) -> str:
        """Build a query for rows of the full version that no later version updates or deletes."""
        key_cols = list(map(quoted, self.key))
        indexed = [
            v for v in versions[1:] if self.versions.contains(v, _REPLACED_KEYS_PATH)
        ]
        unindexed = [v for v in versions[1:] if v not in indexed]
        scans = [self._in_sql(indexed, _REPLACED_KEYS_PATH)] if indexed else []
        scans += [self._in_sql(unindexed)] if unindexed else []
        keys_sql = " UNION ALL ".join(
            f"SELECT {', '.join(key_cols)} FROM {scan}" for scan in scans
        )
        hint = (
            "/*+ BROADCAST(changed) */"
            if indexed and is_broadcastable(self.spark.sql(keys_sql))
            else ""
        )
        join_condition = " AND ".join(
            f"stored.{name} = changed.{name}" for name in key_cols
        )
        return f"""
            SELECT {hint} * FROM {self._in_sql(versions[:1])} AS stored
            ANTI JOIN ({keys_sql}) AS changed ON {join_condition}"""


class RollupTable(_MergeOnReadTable):
    """A table of aggregates per key, updated by upserting partial aggregates.

    ``merge`` maps each column to its SQL aggregate function, such as ``min`` or ``sum``. An upsert
    does not look up existing rows, so its cost is independent of the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        merge: Mapping[str, str],
        schema: StructType | str | None = None,
    ):
        super().__init__(spark, path, key, schema)
        self.merge = dict(merge)

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        self._store_upsert(self._conformed(rows), label)

    def _sql(self, versions: Sequence[Version]) -> str:
        group_by = ", ".join(map(quoted, self.key))
        aggs = ", ".join(
            f"{func}({quoted(c)}) AS {quoted(c)}" for c, func in self.merge.items()
        )
        return f"SELECT {group_by}, {aggs} FROM {self._in_sql(versions)} GROUP BY {group_by}"


def replace_table(rows: DataFrame, name: str, path: str) -> DataFrame:
    """Create or overwrite the table at ``path`` and register it in the catalog as ``name``."""
    table = Table(rows.sparkSession, path)
    table.replace(rows)
    return table.register(name)
