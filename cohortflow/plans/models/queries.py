"""Queries that fit a model to the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.models import (
    anomalies,
    attribution,
    change,
    churn_risk,
    conversion,
    effects,
    forecast,
    projection,
    segments,
)
from cohortflow.plans.inputs import cleaned_events


def subscribe_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each event's subscription probability and its contribution to conversion."""
    return attribution.subscribe_attribution(cleaned_events(spark, data_dir))


def retention_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project monthly active users for recent cohorts from the retention of older cohorts."""
    return projection.retention_projection(cleaned_events(spark, data_dir))


def conversion_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify first-day actions associated with subscribing within 30 days."""
    return conversion.conversion_drivers(cleaned_events(spark, data_dir))


def conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new signups by their propensity to subscribe, as of the end of their first day."""
    return conversion.conversion_propensity(cleaned_events(spark, data_dir)).scores


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score active users by their risk of churning in the next 30 days."""
    return churn_risk.churn_prediction(cleaned_events(spark, data_dir)).scores


def behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active users into five segments, ordered from lowest to highest usage."""
    return segments.behaviour_segments(cleaned_events(spark, data_dir))


def active_users_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-day forecast of daily active users by country, alongside actuals."""
    return forecast.active_users_forecast(cleaned_events(spark, data_dir))


def unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shared and automated accounts from anomalous usage, with supporting evidence."""
    return anomalies.detect_anomalous_accounts(cleaned_events(spark, data_dir))


def onboarding_step_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the conversion and retention uplift from quick verification and an early trial."""
    return effects.onboarding_step_effects(cleaned_events(spark, data_dir))


def explain_conversion_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the segments that best explain the conversion change between the last two quarters."""
    return change.explain_conversion_change(cleaned_events(spark, data_dir))
