"""Retention and active user queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import engagement, retention
from cohortflow.plans.inputs import cleaned_events, new_warehouse


def retention_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily activity and signup cohorts, then report retention for the latest 30 cohorts."""
    events = cleaned_events(spark, data_dir)
    tables = new_warehouse(spark).derive(["signup_cohort", "daily_activity"], events)
    offsets = retention.activity_offsets(
        tables["signup_cohort"], tables["daily_activity"]
    )
    return retention.retention_matrix(offsets)


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and activity date."""
    return retention.daily_activity(cleaned_events(spark, data_dir))


def signup_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first signup date."""
    return retention.signup_cohort(cleaned_events(spark, data_dir))


def activity_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days since signup for each activity date of each signed-up user."""
    return retention.offsets_from_events(cleaned_events(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day 1, 7 and 30 retention for the latest 30 daily cohorts without writing tables."""
    return retention.retention_matrix(activity_offsets(spark, data_dir))


def retention_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day 1, 7 and 30 retention by device type."""
    return retention.segment_retention_from_events(
        cleaned_events(spark, data_dir), "device_type"
    )


def weekly_retention_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per weekly cohort active in each subsequent week, and in that week or later."""
    return retention.weekly_retention_triangle(cleaned_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness for each date."""
    return engagement.rolling_active_users(daily_activity(spark, data_dir))


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned users per month."""
    return engagement.growth_accounting(cleaned_events(spark, data_dir))


def early_use_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion, retention and churn by level of first-week feature usage."""
    return engagement.early_use_outcomes(cleaned_events(spark, data_dir))


def power_user_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly distribution of users by number of active days."""
    return engagement.power_user_curve(daily_activity(spark, data_dir))
