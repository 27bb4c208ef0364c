"""The warehouse: raw, staging and modelled tables under one root folder."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from cohortflow.jobs import incremental
from cohortflow.jobs.incremental import SUMMARIES
from cohortflow.jobs.loading import load_raw_events
from cohortflow.jobs.parallel import run_concurrently
from cohortflow.operators import cleaning, dimensions, profiling
from cohortflow.operators.changes import EventChanges, computed_changes
from cohortflow.schemas import RAW_KEY
from cohortflow.sources.daily_table import DailyTable
from cohortflow.sources.scratch import materialize_to_parquet
from cohortflow.sources.tables import KeyedTable, Table
from cohortflow.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

STAR_SCHEMA = ("dim_users", "fact_events")
ACTIVITY_TABLES = ("daily_activity", "signup_cohort", "user_last_activity")
TABLES = ("raw_events", "stg_events", *STAR_SCHEMA, *ACTIVITY_TABLES)

_TRANSFORMS = {
    "stg_events": cleaning.stage_events,
    "fact_events": dimensions.fact_events,
    **{name: summary.compute for name, summary in SUMMARIES.items()},
}
_KEYS = {
    "raw_events": [RAW_KEY],
    "stg_events": [RAW_KEY],
    **{name: summary.key for name, summary in SUMMARIES.items()},
}


@dataclass(frozen=True)
class StagingReport:
    rows: int
    users: int
    event_names: list[str]


@dataclass(frozen=True)
class TableReport:
    rows: int
    preview: list[Row]


class Warehouse:
    """Builds, updates and reads the warehouse tables. Each build replaces the previous version.

    Builds are idempotent. With a ``build_id``, which should identify one fixed input, they are
    also resumable: a table is skipped if it was already built under that ID from the current
    version of the raw table.
    """

    def __init__(
        self, spark: SparkSession, path: str, build_id: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.build_id = build_id
        self._tables: dict[str, Table | DailyTable] = {}
        # Completion markers, each labelled with a raw table version all derived tables synced to.
        self._completions = VersionedFolder(spark, f"{path}/_completions")

    def table(self, name: str) -> Table | DailyTable:
        if name not in self._tables:
            path = f"{self.path}/{name}"
            if name == "fact_events":
                self._tables[name] = incremental.daily_fact_table(self.spark, path)
            elif name in _KEYS:
                self._tables[name] = KeyedTable(self.spark, path, _KEYS[name])
            else:
                self._tables[name] = Table(self.spark, path)
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_all(self) -> dict[str, DataFrame]:
        """Return all seven tables by name. Raises if a build or merge was left incomplete."""
        if not self._is_complete():
            raise RuntimeError(
                f"the tables at {self.path} do not all match the raw table; rebuild"
            )
        return {name: self.read(name) for name in TABLES}

    def store(self, name: str, df: DataFrame, settings: str = "") -> DataFrame:
        """Write a DataFrame derived from the raw table and the given ``settings``."""
        label = self.build_id and f"{self.build_id}.{self._raw_version()}.{settings}"
        return self.table(name).replace(df, label)

    def derive(self, names: Sequence[str], source: DataFrame) -> dict[str, DataFrame]:
        """Build the named tables from ``source`` concurrently and return the stored results."""
        return run_concurrently(
            self.spark, names, lambda name: self.store(name, _TRANSFORMS[name](source))
        )

    def build(self, raw: DataFrame) -> dict[str, DataFrame]:
        """Validate and load ``raw``, build the derived tables and return all seven by name."""
        load_raw_events(raw, self.table("raw_events"), self.build_id)
        return self.rebuild()

    def merge(self, feed: DataFrame) -> dict[str, DataFrame]:
        """Merge deliveries using ``apply`` and return all seven updated tables."""
        self.apply(feed)
        return self.read_all()

    def apply(self, feed: DataFrame) -> dict[str, DataFrame]:
        """Apply deliveries to all tables and return the ``changed_rows`` of each.

        Only changed rows and their fact table partitions are written; the result matches a full
        rebuild. If a previous build or merge was interrupted, the tables are rebuilt first.
        """
        if not self._is_complete():
            self.rebuild()
        upserted = incremental.upsert_raw_events(self.table("raw_events"), feed)
        # An ID that is new to the raw table cannot exist in the fact table.
        facts = self.read("fact_events")
        redelivered = upserted.filter("change_type = 'updated'")
        changes = self._update(
            incremental.compute_event_changes(facts, upserted, redelivered)
        )
        self._mark_complete()
        return {"raw_events": upserted, **changes}

    def rebuild(self) -> dict[str, DataFrame]:
        """Rebuild the derived tables from the stored raw table and return all seven by name."""
        tables = {"raw_events": self.read("raw_events")}
        tables |= self.derive(["stg_events"], tables["raw_events"])
        tables |= self.derive([*STAR_SCHEMA, *ACTIVITY_TABLES], tables["stg_events"])
        self._mark_complete()
        return tables

    def stage(self, raw: DataFrame) -> StagingReport:
        """Clean ``raw``, write it to ``stg_events`` and return a summary of the staged data."""
        staged = self.derive(["stg_events"], raw)["stg_events"]
        report = StagingReport(
            rows=staged.count(),
            users=profiling.distinct_users(staged).first().users,
            event_names=[
                row.event_name for row in profiling.event_names(staged).collect()
            ],
        )
        log.info("stg_events: %s", report)
        return report

    def build_star_schema(self, events: DataFrame) -> dict[str, TableReport]:
        """Write ``dim_users`` and ``fact_events`` and return a row count and preview for each."""

        def build_table(name: str) -> TableReport:
            stored = self.store(name, _TRANSFORMS[name](events))
            report = TableReport(stored.count(), profiling.preview(stored).collect())
            log.info("%s: %s", name, report)
            return report

        return run_concurrently(self.spark, STAR_SCHEMA, build_table)

    def register(self, prefix: str = "") -> None:
        """Register all seven tables in the catalog. The entries reflect later builds and merges."""
        for name in TABLES:
            self.table(name).register(prefix + name)

    def _update(self, changes: EventChanges) -> dict[str, DataFrame]:
        facts = self.table("fact_events")
        days = changes.days()
        all_events = facts.read()
        partition_events = facts.read(days)
        event_diff = computed_changes(changes.removed, changes.added, [RAW_KEY])
        changed_events = materialize_to_parquet(event_diff, "changes")

        def update_table(name: str) -> DataFrame:
            table = self.table(name)
            if name in SUMMARIES:
                events = partition_events if name == "daily_activity" else all_events
                return incremental.update_summary(
                    table, SUMMARIES[name], events, changes
                )
            if table is facts:
                incremental.rewrite_date_partitions(facts, changes, days)
            else:
                table.apply(changed_events)
            return changed_events

        return run_concurrently(self.spark, _TRANSFORMS, update_table)

    def _raw_version(self) -> str:
        return "".join(
            v.folder for v in self.table("raw_events").versions.current()[-1:]
        )

    def _is_complete(self) -> bool:
        return self._completions.labelled(self._raw_version()) is not None

    def _mark_complete(self) -> None:
        if not self._is_complete():
            self._completions.commit(
                lambda path: None, full=True, label=self._raw_version()
            )
