"""First-day signup features and labels for the conversion models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.events import (
    first_event,
    first_event_time,
    is_event,
    subscribed_within,
)
from cohortflow.functions.times import MICROS_PER_DAY, micros_between
from cohortflow.lifecycle import CONVERSION_DAYS
from cohortflow.operators.skew import lookup_join
from cohortflow.sources.scratch import checkpoint

ONBOARDING_EVENTS = ("verify_email", "login", "start_trial", "feature_use")


def signup_profiles(events: DataFrame, within_days: int = CONVERSION_DAYS) -> DataFrame:
    """Build one row of features and labels per signed-up user.

    * ``signup_time``, ``device_type``, ``country``, ``plan_type``: taken from the first signup.
    * ``earlier_landings``: number of landing page events before signup.
    * One count for each of ``ONBOARDING_EVENTS``, over the 24 hours from signup (inclusive).
    * ``converted_at_once``: subscribed by the end of those 24 hours.
    * ``converted``: subscribed within ``within_days``.
    * ``retained``: logged in or used a feature after the first week and within ``within_days``.
    """
    attributes = ("device_type", "country", "plan_type")
    signups = checkpoint(
        events.filter(is_event("signup", "subscribe"))
        .groupBy("user_id")
        .agg(
            first_event(*attributes, where=is_event("signup")).alias("signup"),
            first_event_time("subscribe").alias("subscribe_time"),
        )
        .filter(F.col("signup").isNotNull())
        .select(
            "user_id",
            F.col("signup.event_ts_utc").alias("signup_time"),
            *(f"signup.{name}" for name in attributes),
            "subscribe_time",
        )
    )
    age = F.col("age")

    def count_events(condition: Column, *event_names: str) -> Column:
        return F.count_if(is_event(*event_names) & condition)

    user_events = events.select("user_id", "event_id", "event_name", "event_ts_utc")
    is_retained = (
        count_events(
            (age > 7 * MICROS_PER_DAY) & (age <= within_days * MICROS_PER_DAY),
            "login",
            "feature_use",
        )
        > 0
    )
    return (
        lookup_join(user_events, signups, ["user_id"], spread_by=["event_id"])
        .withColumn("age", micros_between("signup_time", "event_ts_utc"))
        .groupBy(*signups.columns)
        .agg(
            count_events(age < 0, "landing_page").alias("earlier_landings"),
            *(
                count_events(age.between(0, MICROS_PER_DAY), name).alias(name)
                for name in ONBOARDING_EVENTS
            ),
            is_retained.alias("retained"),
        )
        .withColumns(
            {
                "converted_at_once": subscribed_within(1),
                "converted": subscribed_within(within_days),
            }
        )
        .drop("subscribe_time")
    )


def undecided_signups(
    events: DataFrame, within_days: int = CONVERSION_DAYS
) -> DataFrame:
    """Return ``signup_profiles`` for users who had not subscribed by the end of their first day."""
    return signup_profiles(events, within_days).filter(~F.col("converted_at_once"))
