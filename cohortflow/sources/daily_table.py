"""A date-partitioned table that supports overwriting individual partitions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.sources.sql_names import SqlNames, quoted
from cohortflow.sources.tables import Table, table_writer
from cohortflow.sources.versions import VersionedFolder


class DailyTable:
    """A table partitioned by ``event_date``, with an index mapping each partition to its version.

    Unlike a dynamic partition overwrite, replacing the index updates all partitions atomically and
    can clear a partition. The index has one row per date, regardless of table size.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, date_expr: Column
    ) -> None:
        """``date_expr`` derives the partition date from the columns in ``schema``."""
        self.spark = spark
        self._schema = StructType.fromDDL(schema)
        self._day = date_expr
        self._scans: dict[str, DataFrame] = {}
        self._writes = VersionedFolder(spark, f"{path}/days")
        self._index = Table(
            spark, f"{path}/index", "event_date date, row_count bigint, version string"
        )
        self._names = SqlNames(spark, self._index.versions, self._sql)

    def exists(self) -> bool:
        return self._index.exists()

    def day_sizes(self) -> DataFrame:
        """Return the ``event_date`` and ``row_count`` of each partition."""
        return self._index.read().select("event_date", "row_count")

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for ``days``, or all partitions by default."""
        scans = (
            self._scan(version)
            .filter(_event_date_in(dates))
            .select(*self._schema.names)
            for version, dates in self._days_by_version(days).items()
        )
        empty_df = self.spark.createDataFrame([], self._schema).limit(0)
        return reduce(DataFrame.unionByName, scans, empty_df)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` unless the last write had ``label``, then read it."""
        if not self._index.holds(label):
            self._index.replace(self._write(df), label)
        self._names.refresh()
        return self.read()

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions for ``days``, clearing any that have no rows in ``df``."""
        unchanged = self._index.read().filter(~_event_date_in(days))
        self._index.replace(
            unchanged.unionByName(self._write(df.filter(self._day.isin(*days))))
        )
        self._names.refresh()

    def register(self, name: str) -> DataFrame:
        """Register the table as a catalog view that is refreshed after every write."""
        return self._names.add(name)

    def superseded(self) -> list[str]:
        """List directories with no active partitions, which a retention policy may remove."""
        active_paths = {
            f"{self._writes.path}/{version}" for version in self._days_by_version()
        }
        return sorted(
            {*self._writes.superseded(), *self._index.superseded()} - active_paths
        )

    def _days_by_version(
        self, days: Collection[date] | None = None
    ) -> dict[str, list[date]]:
        days_by_version = defaultdict(list)
        for entry in self._index.read().collect():
            if days is None or entry.event_date in days:
                days_by_version[entry.version].append(entry.event_date)
        return days_by_version

    def _write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new date-partitioned version and return its index entries."""
        dated_df = df.select(*self._schema.names).withColumn("event_date", self._day)
        # Rebalance to write one file per small partition and split skewed partitions across tasks.
        writer = table_writer(dated_df.hint("rebalance", "event_date")).partitionBy(
            "event_date"
        )
        version = self._writes.commit(writer.parquet, full=True).folder
        row_counts = (
            self._scan(version)
            .groupBy("event_date")
            .agg(F.count("*").alias("row_count"))
        )
        return row_counts.withColumn("version", F.lit(version))

    def _scan(self, version: str) -> DataFrame:
        # Versions are immutable, so reuse the DataFrame to avoid repeated file listing.
        if version not in self._scans:
            schema = StructType(
                [field for field in self._schema if field.name != "event_date"]
            )
            reader = self.spark.read.schema(schema.add("event_date", "date"))
            self._scans[version] = reader.parquet(f"{self._writes.path}/{version}")
        return self._scans[version]

    def _sql(self) -> str:
        columns = ", ".join(map(quoted, self._schema.names))
        nulls = (
            f"NULL::{f.dataType.simpleString()} AS {quoted(f.name)}"
            for f in self._schema
        )
        queries = [f"SELECT {', '.join(nulls)} WHERE false"]
        for version, days in self._days_by_version().items():
            path = quoted(f"{self._writes.path}/{version}")
            dates = ", ".join(f"DATE '{day}'" for day in days)
            queries.append(
                f"SELECT {columns} FROM parquet.{path} WHERE event_date IN ({dates})"
            )
        return " UNION ALL ".join(queries)


def _event_date_in(days: Collection[date]) -> Column:
    return F.col("event_date").isin(*days)
