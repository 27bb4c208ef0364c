"""Jobs that load the raw table from events, CSV exports and deliveries."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortflow.jobs.parallel import run_concurrently
from cohortflow.operators.constraints import (
    ConstraintViolation,
    is_complete,
    rejection_reason,
    require_constraints,
)
from cohortflow.operators.csv_records import check_files, mark_records, parse_file_lines
from cohortflow.operators.skew import lookup_join
from cohortflow.schemas import RAW_COLUMNS
from cohortflow.sources.csv_files import CsvInbox, read_events_csv
from cohortflow.sources.database import DatabaseTable
from cohortflow.sources.datasets import create_small_df
from cohortflow.sources.scratch import (
    checkpoint,
    scratch_folder,
    materialize_to_parquet,
)
from cohortflow.sources.tables import Table

log = logging.getLogger(__name__)


def load_raw_events(
    raw: DataFrame,
    target: Table,
    label: str | None = None,
    complete_rows: int | None = None,
) -> int:
    """Overwrite the raw table with ``raw`` and return the number of rows loaded.

    Duplicate keys or missing required values raise ``ConstraintViolation`` with the failed
    constraints and leave the table unchanged. See ``require_constraints`` for ``complete_rows``.
    """
    events = raw.select(*RAW_COLUMNS)
    row_count = require_constraints(events, complete_rows=complete_rows)
    target.replace(events, label)
    log.info("loaded %d raw events", row_count)
    return row_count


def try_full_loads(sources: Mapping[str, DataFrame], target: Table) -> DataFrame:
    """Attempt a full load from each source in order and return the outcome of each attempt."""
    attempts = []
    for attempt, (source, raw) in enumerate(sources.items(), start=1):
        try:
            input_count, accepted = load_raw_events(raw, target), True
        except ConstraintViolation as error:
            log.warning("%s: %s", source, error)
            input_count, accepted = error.rows_offered, False
        stored_count = target.read().count() if target.exists() else 0
        attempts.append((attempt, source, input_count, accepted, stored_count))
    return create_small_df(
        target.spark,
        attempts,
        "attempt int, source string, rows_offered bigint, accepted boolean, rows_stored bigint",
    )


def ingest_exports(
    inbox: CsvInbox, target: Table, label: str | None = None
) -> DataFrame:
    """Overwrite the raw table with fully valid exports and return every export's validation result.

    Raises without changing the table if the folder has no files, or has subfolders that would be
    skipped.
    """
    lines = mark_records(
        materialize_to_parquet(
            parse_file_lines(inbox.read(target.spark)), "parsed-exports"
        )
    )
    validation_results = checkpoint(check_files(lines))
    rejected_files = validation_results.filter(~F.col("accepted")).select("file_name")
    records = lines.filter("is_record")
    accepted = lookup_join(
        records, rejected_files, ["file_name"], ["position"], how="left_anti"
    )
    stored = target.replace(accepted.select(*RAW_COLUMNS), label)
    log.info("loaded %d raw events from %s", stored.count(), inbox.path)
    return inbox.with_export_names(validation_results)


def reload_export(
    path: str, target: Table, quarantine: Table, label: str | None = None
) -> int:
    """Overwrite the raw table with the export at ``path`` and return the number of rows loaded.

    Multi-line records are supported. Records missing a required value go to ``quarantine``.
    A duplicate key, a malformed record, or a missing or unreadable folder raises an error and
    leaves both tables unchanged.
    """
    # Count during the write; Spark includes each task's metrics only once, even after retries.
    observation = Observation()
    complete_count = F.count_if(is_complete()).alias("complete")
    records = materialize_to_parquet(
        read_events_csv(target.spark, path).observe(observation, complete_count),
        "export",
    )
    row_count = load_raw_events(
        records.filter(is_complete()), target, label, observation.get["complete"]
    )
    quarantine.replace(records.filter(~is_complete()))
    return row_count


def csv_to_database(
    spark: SparkSession, inbox: CsvInbox, table: DatabaseTable, multi_line: bool = False
) -> tuple[int, DataFrame]:
    """Refresh a database table from validated exports; return the loaded row count and rejects.

    Rejects are files (see ``ingest_exports``), or records if ``multi_line`` is set (see
    ``reload_export``).
    """
    accepted, quarantine = (
        Table(spark, scratch_folder(spark, "records")) for _ in range(2)
    )
    if multi_line:
        reload_export(inbox.path, accepted, quarantine)
        rejected = quarantine.read()
    else:
        rejected = ingest_exports(inbox, accepted).filter(~F.col("accepted"))
    row_count = table.refresh(accepted.read())
    log.info(
        "loaded %d rows into %s, with %d refusals",
        row_count,
        table.name,
        rejected.count(),
    )
    return row_count, rejected


def quarantine_deliveries(
    feed: DataFrame, accepted: Table, quarantine: Table
) -> DataFrame:
    """Route deduplicated deliveries to the two tables and return quarantined rows with reasons."""
    validated = feed.withColumn("reason", rejection_reason())
    outputs = {
        "accepted": (
            accepted,
            validated.filter(F.col("reason").isNull()).drop("reason"),
        ),
        "refused": (quarantine, validated.filter(F.col("reason").isNotNull())),
    }

    def write_output(name: str) -> DataFrame:
        table, deliveries = outputs[name]
        # Rows with the same delivery ID are exact duplicates.
        return table.replace(deliveries.distinct())

    return run_concurrently(feed.sparkSession, outputs, write_output)["refused"]
