"""Queries that profile the event log and audit event tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import audits, dimensions, profiling
from cohortflow.plans.inputs import cleaned_events
from cohortflow.sources.datasets import read_event_feed, read_raw_events


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows, users and event names in the raw event log."""
    return profiling.dataset_summary(read_raw_events(spark, data_dir))


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users per cleaned event name, with retained and dropped totals."""
    return profiling.staging_checks(read_raw_events(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the staging table, user dimension and fact table."""
    events = cleaned_events(spark, data_dir)
    return profiling.row_counts(
        {
            "stg_events": events,
            "dim_users": dimensions.dim_users(events),
            "fact_events": dimensions.fact_events(events),
        }
    )


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct user count after cleaning."""
    return profiling.distinct_users(cleaned_events(spark, data_dir))


def event_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct event names after cleaning."""
    return profiling.event_names(cleaned_events(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the fact table, ordered by event ID."""
    facts = dimensions.fact_events(cleaned_events(spark, data_dir))
    return profiling.preview(facts, order_by=["event_id"])


def rejected_event_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users for each unknown event name dropped during cleaning."""
    return audits.rejected_event_names(read_raw_events(spark, data_dir))


def double_fired_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events recorded under different event IDs."""
    return audits.double_fired_events(cleaned_events(spark, data_dir))


def lifecycle_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often users skip a lifecycle event or reach it out of order."""
    return audits.lifecycle_order_audit(cleaned_events(spark, data_dir))


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume per event name and flag likely outages and spikes."""
    return audits.daily_volume_alerts(cleaned_events(spark, data_dir))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily delivery lateness and the share of deliveries that streaming jobs drop."""
    return audits.delivery_lateness(read_event_feed(spark, data_dir))
