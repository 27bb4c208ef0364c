"""Approximate queries that trade a small, known error for speed and bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import sketches
from cohortflow.plans.inputs import cleaned_events, milestones, new_table
from cohortflow.sources.datasets import read_raw_events


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches and use them to estimate DAU, WAU and MAU."""
    daily_sketches = sketches.daily_user_sketches(cleaned_events(spark, data_dir))
    return sketches.approx_active_users(
        new_table(spark, "daily_user_sketches").replace(daily_sketches)
    )


def approx_monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly user sketches and estimate the user overlap between each pair of months."""
    monthly_sketches = sketches.monthly_user_sketches(cleaned_events(spark, data_dir))
    stored_sketches = new_table(spark, "monthly_user_sketches").replace(
        monthly_sketches
    )
    return sketches.approx_monthly_retention(stored_sketches)


def approx_funnel_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user count at each funnel step by country."""
    return sketches.approx_funnel_by_country(cleaned_events(spark, data_dir))


def approx_step_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the hours to reach each funnel step."""
    return sketches.approx_step_quantiles(milestones(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users who account for at least 0.1% of raw events."""
    return sketches.approx_heavy_users(read_raw_events(spark, data_dir))


def sampled_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the funnel from a deterministic 10% sample of users."""
    return sketches.sampled_funnel(cleaned_events(spark, data_dir))
