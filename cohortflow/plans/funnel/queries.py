"""Funnel and conversion queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.lifecycle import Funnel
from cohortflow.lifecycle import SUBSCRIPTION_FUNNEL
from cohortflow.operators import (
    attempts,
    changes,
    cleaning,
    conversion,
    funnel,
    ordered_funnel,
)
from cohortflow.plans.inputs import (
    cleaned_events,
    dimension_facts,
    milestones,
    step_milestones,
)
from cohortflow.sources.datasets import (
    read_event_feed,
    read_funnel_steps,
    read_raw_events,
    read_shop_events,
)
from cohortflow.sources.scratch import materialize_to_parquet

SHOP_FUNNEL = Funnel.of("view", "click", "signup", "purchase")


def funnel_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize step counts, conversion, drop-off, median hours and engagement gap in one row."""
    return funnel.funnel_overview(cleaned_events(spark, data_dir))


def user_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's earliest timestamp for each funnel step."""
    return milestones(spark, data_dir)


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reached each step."""
    return funnel.funnel_counts(milestones(spark, data_dir))


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each step's user count as a percentage of the previous step's."""
    return funnel.funnel_conversion(milestones(spark, data_dir))


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reached each step but not the next."""
    return funnel.funnel_dropoff(milestones(spark, data_dir))


def funnel_dropoff_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of users at each step who did not reach the next."""
    return funnel.funnel_dropoff_pct(milestones(spark, data_dir))


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours between consecutive steps for each user."""
    return funnel.step_durations(milestones(spark, data_dir))


def median_step_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median hours between consecutive steps."""
    return funnel.median_step_hours(
        step_milestones(spark, data_dir, *SUBSCRIPTION_FUNNEL.events)
    )


def step_hours_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the hours to reach each step, by device."""
    return conversion.step_hours_by_device(cleaned_events(spark, data_dir))


def signup_to_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall signup-to-subscription conversion rate."""
    return funnel.signup_to_subscription(milestones(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the activation rate and the median hours from signup to verification."""
    steps = "signup", "verify_email", "start_trial"
    return funnel.kpi_summary(step_milestones(spark, data_dir, *steps))


def engagement_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who signed up but never used a feature."""
    return funnel.engagement_gap(cleaned_events(spark, data_dir))


def engagement_gap_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who signed up but never used a feature."""
    return funnel.engagement_gap_users(cleaned_events(spark, data_dir))


def conversion_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by landing-to-subscription conversion."""
    return conversion.conversion_by_country(dimension_facts(spark, data_dir))


def conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute landing-to-subscription conversion by device type."""
    return conversion.conversion_by_device(dimension_facts(spark, data_dir))


def conversion_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute landing-to-subscription conversion by platform (web, mobile or other)."""
    return conversion.conversion_by_platform(cleaned_events(spark, data_dir))


def market_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion by country, with confidence intervals to assess significance."""
    return conversion.market_comparison(cleaned_events(spark, data_dir))


def cross_device_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subscribers' first landing device, subscription device and time to convert."""
    return conversion.cross_device_conversion(cleaned_events(spark, data_dir))


def funnel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the funnel by country, device and first month, with all subtotals."""
    return conversion.funnel_cube(cleaned_events(spark, data_dir))


def cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day subscription rate for the latest 12 monthly signup cohorts."""
    return conversion.cohort_conversion(
        step_milestones(spark, data_dir, "signup", "subscribe")
    )


def conversion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative conversion over the first 30 days for each monthly signup cohort."""
    return conversion.conversion_curve(milestones(spark, data_dir))


def restate_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 30-day conversion by signup month before and after merging the feed."""
    steps = Funnel.of("signup", "subscribe")
    raw_events = read_raw_events(spark, data_dir)
    latest_deliveries = materialize_to_parquet(
        changes.latest_deliveries(read_event_feed(spark, data_dir)), "latest-deliveries"
    )
    milestones_before, milestones_after = (
        funnel.user_milestones(cleaning.stage_events(events, steps.events), steps)
        for events in (raw_events, changes.merge_events(raw_events, latest_deliveries))
    )
    return conversion.restated_cohort_conversion(milestones_before, milestones_after)


def ordered_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all analyst-defined funnels, requiring steps in order and within 30 days."""
    events = cleaning.normalize_events(read_raw_events(spark, data_dir))
    return ordered_funnel.ordered_funnels(events, read_funnel_steps(spark, data_dir))


def conversion_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's successive 30-day funnel attempts and whether each converted."""
    return attempts.conversion_attempts(cleaned_events(spark, data_dir))


def daily_funnel_other_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel for the shop event log, which has its own schema and steps."""
    shop_events = read_shop_events(spark, data_dir)
    events = cleaning.adapt_log(
        shop_events, user="user_id", name="event_type", time="ts", event_id="event_id"
    )
    return funnel.daily_funnel(events, SHOP_FUNNEL)
