"""Incremental updates to stored tables from new, redelivered and corrected events.

Each job writes only its changes, in one atomic step. Jobs are idempotent: rerunning with the same
deliveries changes nothing.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.events import event_date
from cohortflow.operators import churn, dimensions, retention
from cohortflow.operators.changes import (
    EventChanges,
    SummaryTable,
    computed_changes,
    latest_deliveries,
    rows_with_ids,
    summary_changes,
)
from cohortflow.operators.cleaning import stage_events
from cohortflow.operators.constraints import require_constraints
from cohortflow.schemas import RAW_KEY
from cohortflow.sources.daily_table import DailyTable
from cohortflow.sources.datasets import create_small_df
from cohortflow.sources.scratch import materialize_to_parquet
from cohortflow.sources.tables import KeyedTable

# The warehouse's per-user summary tables.
SUMMARIES = {
    "dim_users": SummaryTable(
        dimensions.dim_users,
        dimensions.DIM_USERS_KEY,
        {"first_seen_at": F.min, "last_seen_at": F.max},
    ),
    "daily_activity": SummaryTable(
        retention.daily_activity, ["user_id", "activity_date"], {}
    ),
    "signup_cohort": SummaryTable(
        retention.signup_cohort, ["user_id"], {"signup_date": F.min}
    ),
    "user_last_activity": SummaryTable(
        churn.user_last_activity, ["user_id"], {"last_active_date": F.max}
    ),
}


def upsert_raw_events(table: KeyedTable, feed: DataFrame) -> DataFrame:
    """Upsert deliveries into the raw table and return the inserted and updated rows."""
    latest = materialize_to_parquet(latest_deliveries(feed), "latest-deliveries")
    existing = materialize_to_parquet(
        rows_with_ids(table.read(), latest), "resent-events"
    )
    changes = materialize_to_parquet(
        computed_changes(existing, latest, [RAW_KEY]), "raw-changes"
    )
    # An upsert keeps one row per key, so only the changed rows need constraint checks.
    require_constraints(changes)
    table.apply(changes)
    return changes


def compute_event_changes(
    events: DataFrame, latest: DataFrame, redelivered: DataFrame | None = None
) -> EventChanges:
    """Compute the changes to the cleaned ``events`` from the materialized raw events ``latest``.

    A redelivered event that matches the stored row after cleaning is both removed and added. If
    the rows of ``latest`` with existing IDs are known, pass them as ``redelivered`` to restrict
    the lookup to those IDs.
    """
    removed = materialize_to_parquet(
        rows_with_ids(events, latest if redelivered is None else redelivered),
        "replaced-events",
    )
    return EventChanges(removed, dimensions.fact_events(stage_events(latest)))


def update_summary(
    table: KeyedTable, summary: SummaryTable, events: DataFrame, changes: EventChanges
) -> DataFrame:
    """Update the stored ``summary`` of ``events`` and return the changed rows."""
    changed_rows = materialize_to_parquet(
        summary_changes(summary, table.read(), events, changes), "summary-changes"
    )
    table.apply(changed_rows)
    return changed_rows


def merge_dim_users(
    dim_table: KeyedTable, raw: DataFrame, feed: DataFrame
) -> DataFrame:
    """Merge deliveries into the user dimension built from ``raw`` and return the changed rows."""
    events = stage_events(raw)
    latest = materialize_to_parquet(latest_deliveries(feed), "latest-deliveries")
    return update_summary(
        dim_table, SUMMARIES["dim_users"], events, compute_event_changes(events, latest)
    )


def daily_fact_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the fact table, partitioned by event date."""
    return DailyTable(spark, path, dimensions.FACT_SCHEMA, event_date())


def rewrite_date_partitions(
    facts: DailyTable, changes: EventChanges, days: Collection[date]
) -> None:
    """Apply ``changes`` to the given date partitions without reading or writing any others."""
    if days:
        facts.replace_days(
            changes.remaining(facts.read(days)).unionByName(changes.added), days
        )


def backfill_fact_days(facts: DailyTable, feed: DataFrame) -> DataFrame:
    """Rewrite the partitions affected by ``feed`` and return their row counts before and after.

    A correction that moves an event to another date affects both partitions; one that sets an
    unknown event name deletes the event. A redelivered event that matches the stored row after
    cleaning is a no-op.
    """
    changes = compute_event_changes(
        facts.read(),
        materialize_to_parquet(latest_deliveries(feed), "latest-deliveries"),
    )
    days = changes.days()
    counts_before = dict(facts.day_sizes().collect())
    rewrite_date_partitions(facts, changes, days)
    counts_after = dict(facts.day_sizes().collect())
    return create_small_df(
        facts.spark,
        ((day, counts_before.get(day, 0), counts_after.get(day, 0)) for day in days),
        "event_date date, rows_before bigint, rows_after bigint",
    )
