"""Shared query inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.jobs.warehouse import Warehouse
from cohortflow.operators.cleaning import stage_events
from cohortflow.operators.dimensions import dim_users, user_facts
from cohortflow.operators.funnel import user_milestones
from cohortflow.sources.csv_files import RestoredInbox, restore_exports
from cohortflow.sources.datasets import read_csv_lines, read_raw_events
from cohortflow.sources.scratch import scratch_folder
from cohortflow.sources.tables import Table


def cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_events(read_raw_events(spark, data_dir))


def milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_milestones(cleaned_events(spark, data_dir))


def step_milestones(spark: SparkSession, data_dir: str, *steps: str) -> DataFrame:
    """Compute milestones for ``steps`` only, to avoid aggregating users with no matching events."""
    return user_milestones(stage_events(read_raw_events(spark, data_dir), steps))


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_users(cleaned_events(spark, data_dir))


def dimension_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension enriched with each user's milestones and last activity."""
    return user_facts(cleaned_events(spark, data_dir), by=["country", "device_type"])


def csv_inbox(spark: SparkSession, data_dir: str) -> RestoredInbox:
    """Restore the archived CSV exports as files in a scratch directory."""
    return restore_exports(
        read_csv_lines(spark, data_dir), scratch_folder(spark, "exports")
    )


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def new_table(spark: SparkSession, name: str) -> Table:
    return Table(spark, scratch_folder(spark, name))
