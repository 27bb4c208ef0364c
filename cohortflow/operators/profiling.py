"""Sanity checks to run after a load or a build."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.events import is_event
from cohortflow.functions.rows import explode_records, named_struct
from cohortflow.lifecycle import LIFECYCLE_EVENTS
from cohortflow.operators.cleaning import normalize_events


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    counts = (
        table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def merge_summary(
    merged: Mapping[str, DataFrame], changes: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's row count before and after applying its ``changes``.

    An updated row counts as both added and removed. The pre-merge counts are derived from the
    stored ``merged`` tables and their changes.
    """
    change_type = F.col("change_type")
    summaries = (
        changes_df.agg(
            F.count_if(change_type != "deleted").alias("rows_added"),
            F.count_if(change_type != "inserted").alias("rows_removed"),
        ).select(
            F.lit(name).alias("table_name"),
            merged[name].agg(F.count("*")).scalar().alias("rows_after"),
            "*",
        )
        for name, changes_df in changes.items()
    )
    rows_before = F.col("rows_after") - F.col("rows_added") + F.col("rows_removed")
    return reduce(DataFrame.unionByName, summaries).select(
        "table_name",
        rows_before.alias("rows_before"),
        "rows_after",
        "rows_added",
        "rows_removed",
    )


def distinct_users(events: DataFrame) -> DataFrame:
    """Return a single row with the exact distinct count of ``users``."""
    return events.agg(F.count_distinct("user_id").alias("users"))


def event_names(events: DataFrame) -> DataFrame:
    """Return the distinct event names in sorted order."""
    return events.select("event_name").distinct().orderBy("event_name")


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if it is empty."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def dataset_summary(raw: DataFrame) -> DataFrame:
    """Return a single row with the raw log's row count, user count and unnormalized event names.

    The names are concatenated into one string. For a log with many distinct invalid names, use
    ``audits.rejected_event_names``, which returns one row per name.
    """
    event_counts = raw.groupBy("event_name").agg(F.count("*").alias("event_count"))
    return event_counts.agg(
        F.coalesce(F.sum("event_count"), F.lit(0)).alias("total_rows"),
        F.array_join(F.sort_array(F.collect_list("event_name")), ",").alias(
            "event_names"
        ),
    ).select(
        "total_rows", distinct_users(raw).scalar().alias("total_users"), "event_names"
    )


def staging_checks(
    raw: DataFrame, allowed_events: Sequence[str] = LIFECYCLE_EVENTS
) -> DataFrame:
    """Count events and users per normalized event name, along with staged and dropped totals.

    Pre-aggregating event counts by user computes all the distinct counts in one shuffle.
    """
    count_cols = {name: f"events_{i}" for i, name in enumerate(sorted(allowed_events))}
    per_user = (
        normalize_events(raw)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("raw_rows"),
            *(
                F.count_if(is_event(name)).alias(column)
                for name, column in count_cols.items()
            ),
        )
        .withColumn("staged", sum(map(F.col, count_cols.values())))
    )
    totals = per_user.agg(
        F.sum("staged").alias("staged_rows"),
        F.count_if(F.col("staged") > 0).alias("staged_users"),
        F.sum(F.col("raw_rows") - F.col("staged")).alias("dropped_rows"),
        *(
            named_struct(
                event_name=name,
                event_count=F.sum(column),
                users=F.count_if(F.col(column) > 0),
            ).alias(column)
            for name, column in count_cols.items()
        ),
    )
    return (
        totals.select(
            explode_records(map(F.col, count_cols.values())),
            "staged_rows",
            "staged_users",
            "dropped_rows",
        )
        .filter(F.col("event_count") > 0)
        .orderBy("event_name")
    )


def load_summary(raw: DataFrame) -> DataFrame:
    """Return a single row of reconciliation metrics to verify that the raw table fully loaded."""
    return raw.agg(
        F.count("*").alias("rows_loaded"),
        F.count_distinct("user_id").alias("total_users"),
        F.count_if(F.col("plan_type").isNull()).alias("null_plans"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
    )
