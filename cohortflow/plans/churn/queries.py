"""Churn queries, where churn is defined as 30 days of inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import churn, dimensions, retention
from cohortflow.plans.inputs import cleaned_events, dimension_facts, new_warehouse


def churn_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist each user's last activity and report churn for the latest 12 signup months."""
    events = cleaned_events(spark, data_dir)
    tables = new_warehouse(spark).derive(
        ["user_last_activity", "signup_cohort"], events
    )
    flags = churn.churn_flags(tables["user_last_activity"])
    return churn.churn_by_cohort(flags, tables["signup_cohort"])


def user_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last activity date."""
    return churn.user_last_activity(cleaned_events(spark, data_dir))


def churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last activity date and churn flag for every user with any activity."""
    return churn.churn_flags(user_last_activity(spark, data_dir))


def recent_user_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently active users with their churn flags."""
    return churn.recent_user_status(churn_flags(spark, data_dir))


def churn_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churn for the latest 12 signup months without persisting any tables."""
    facts = dimensions.user_facts(cleaned_events(spark, data_dir))
    return churn.churn_by_cohort(churn.churn_flags(facts))


def churn_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churn by device type."""
    return churn.churn_by_device(churn.churn_flags(dimension_facts(spark, data_dir)))


def churn_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the churn rate as of each month end."""
    return churn.churn_history(cleaned_events(spark, data_dir))


def inactivity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's churn periods, with the reactivation date if there is one."""
    return churn.inactivity_spells(
        retention.daily_activity(cleaned_events(spark, data_dir))
    )


def cancel_versus_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down subscribers by cancellation status and inactivity status."""
    return churn.cancel_versus_inactivity(cleaned_events(spark, data_dir))


def churn_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves by first device, treating still-active users as right-censored."""
    return churn.churn_survival_curve(cleaned_events(spark, data_dir))
