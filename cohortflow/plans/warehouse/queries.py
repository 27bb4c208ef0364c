"""Queries that clean events, build the warehouse and apply incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.jobs import incremental, reports
from cohortflow.jobs.warehouse import TABLES
from cohortflow.operators import cleaning, dimensions, engagement, profiling
from cohortflow.plans.inputs import (
    cleaned_events,
    csv_inbox,
    milestones,
    new_table,
    new_warehouse,
    user_dimension,
)
from cohortflow.sources import tables
from cohortflow.sources.datasets import read_event_feed, read_raw_events
from cohortflow.sources.scratch import checkpoint, scratch_folder


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the string columns of all raw events, including those with unknown names."""
    return cleaning.normalize_events(read_raw_events(spark, data_dir))


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned events to the staging table and return it."""
    warehouse = new_warehouse(spark)
    warehouse.stage(read_raw_events(spark, data_dir))
    return warehouse.read("stg_events")


def fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table, with one row per cleaned event."""
    return dimensions.fact_events(cleaned_events(spark, data_dir))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-seen and last-seen times per user, country and device."""
    return user_dimension(spark, data_dir)


def dim_users_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user, with the country and device of their first event."""
    return dimensions.dim_users_unique(cleaned_events(spark, data_dir))


def attach_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's milestones to every device type they used."""
    devices = checkpoint(
        cleaned_events(spark, data_dir)["user_id", "device_type"].distinct()
    )
    return dimensions.attach_segment(
        milestones(spark, data_dir), devices, "device_type"
    )


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a one-row-per-user table with the user dimension and read it from the catalog."""
    path = scratch_folder(spark, "dim_users")
    tables.replace_table(dim_users_unique(spark, data_dir), "user_dimension", path)
    return tables.replace_table(user_dimension(spark, data_dir), "user_dimension", path)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the fact table and user dimension, then return the dimension."""
    warehouse = new_warehouse(spark)
    warehouse.build_star_schema(cleaned_events(spark, data_dir))
    return warehouse.read("dim_users")


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all seven tables from the raw events and return their row counts."""
    return profiling.row_counts(
        new_warehouse(spark).build(read_raw_events(spark, data_dir))
    )


def csv_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables and reports from the CSV exports and return the headline metrics."""
    warehouse_dir = scratch_folder(spark, "warehouse")
    return reports.csv_to_reports(
        spark, csv_inbox(spark, data_dir), warehouse_dir
    ).headline()


def report_from_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and run the cohort reports on its catalog views from a new session."""
    warehouse = new_warehouse(spark)
    warehouse.build(read_raw_events(spark, data_dir))
    warehouse.register()
    new_session = spark.newSession()
    return reports.StandardReports(
        {name: new_session.table(name) for name in TABLES}
    ).cohort_rates()


def merge_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into all seven tables and count the rows added and removed per table."""
    warehouse = new_warehouse(spark)
    warehouse.build(read_raw_events(spark, data_dir))
    warehouse.register("merged_")
    changes = warehouse.apply(read_event_feed(spark, data_dir))
    return profiling.merge_summary(warehouse.read_all(), changes)


def user_lifecycle_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a data mart of funnel, retention and churn facts, with one row per user."""
    mart = engagement.user_lifecycle_mart(cleaned_events(spark, data_dir))
    return new_table(spark, "user_lifecycle_mart").replace(mart)


def merge_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored user dimension and return the changed rows."""
    dim_table = new_warehouse(spark).table("dim_users")
    dim_table.replace(user_dimension(spark, data_dir))
    raw_events = read_raw_events(spark, data_dir)
    feed = read_event_feed(spark, data_dir)
    return incremental.merge_dim_users(dim_table, raw_events, feed)


def backfill_fact_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the date-partitioned fact table from the feed and list the rewritten partitions."""
    fact_table = incremental.daily_fact_table(
        spark, scratch_folder(spark, "fact_events")
    )
    fact_table.replace(fact_events(spark, data_dir))
    return incremental.backfill_fact_days(fact_table, read_event_feed(spark, data_dir))
