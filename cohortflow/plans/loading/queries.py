"""Queries that load, merge and export raw events."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.jobs import incremental, loading
from cohortflow.operators import constraints, profiling
from cohortflow.operators.skew import broadcast_if_small
from cohortflow.plans.inputs import csv_inbox, new_table, new_warehouse
from cohortflow.sources.datasets import read_csv_lines, read_event_feed, read_raw_events
from cohortflow.sources.scratch import (
    checkpoint,
    scratch_folder,
    materialize_to_parquet,
)


def ingest_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the raw table from the CSV exports, rejecting files with any invalid record."""
    return loading.ingest_exports(
        csv_inbox(spark, data_dir), new_table(spark, "raw_events")
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows violating the raw table's primary key and each NOT NULL constraint."""
    return constraints.check_constraints(read_event_feed(spark, data_dir))


def load_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt full loads of the log, then the feed. A rejected load leaves the table unchanged."""
    sources = {
        "raw_events": read_raw_events(spark, data_dir),
        "event_feed": read_event_feed(spark, data_dir),
    }
    return loading.try_full_loads(sources, new_table(spark, "raw_events"))


def quarantine_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid deliveries, quarantine the rest, and return the rejected rows with reasons."""
    rejected = loading.quarantine_deliveries(
        read_event_feed(spark, data_dir),
        accepted=new_table(spark, "accepted_deliveries"),
        quarantine=new_table(spark, "refused_deliveries"),
    )
    return rejected.select("delivery_id", "received_at", "event_id", "reason")


def upsert_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the raw table and return each event with its change type."""
    table = new_warehouse(spark).table("raw_events")
    loading.load_raw_events(read_raw_events(spark, data_dir), table)
    changes = incremental.upsert_raw_events(table, read_event_feed(spark, data_dir))
    unchanged, upserted = table.read_parts()
    updated = changes.filter(F.col("change_type") == "updated").select(
        "event_id", "change_type"
    )
    return (
        upserted.join(broadcast_if_small(updated), "event_id", "left")
        .fillna({"change_type": "inserted"})
        .unionByName(unchanged.withColumn("change_type", F.lit("unchanged")))
    )
