"""Queries over each user's ordered event sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import journeys, subscriptions
from cohortflow.plans.inputs import cleaned_events

_EVENT_COLUMNS = ("event_id", "user_id", "event_name", "event_ts_utc")


def classify_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify users by lifecycle type, from bounce to churned subscriber."""
    return journeys.classify_users(cleaned_events(spark, data_dir))


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds from each event to the same user's next event."""
    return journeys.event_gaps(cleaned_events(spark, data_dir).select(*_EVENT_COLUMNS))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity timeout."""
    return journeys.user_sessions(cleaned_events(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of transitions between consecutive events."""
    return journeys.event_transitions(cleaned_events(spark, data_dir))


def journey_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank user paths through the lifecycle events."""
    return journeys.journey_paths(cleaned_events(spark, data_dir))


def plan_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's recorded plan and the plan inferred from the event history."""
    return subscriptions.plan_state(
        cleaned_events(spark, data_dir).select(*_EVENT_COLUMNS, "plan_type")
    )


def plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's recorded plan history with validity intervals (SCD Type 2)."""
    return subscriptions.plan_history(cleaned_events(spark, data_dir))


def daily_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active subscribers and started and ended subscriptions per day."""
    return subscriptions.daily_subscribers(cleaned_events(spark, data_dir))


def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription period from start to cancellation, including win-backs."""
    return subscriptions.subscription_spells(cleaned_events(spark, data_dir))
