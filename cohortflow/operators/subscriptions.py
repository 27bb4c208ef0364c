"""Plan and subscription state changes derived from each user's events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.events import event_date, first_event_time, is_event
from cohortflow.functions.text import lookup
from cohortflow.functions.times import MICROS_PER_DAY, micros_between
from cohortflow.lifecycle import PLAN_AFTER_EVENT
from cohortflow.operators.series import fill_gaps, running_total
from cohortflow.operators.timeline import (
    with_slice,
    with_last_value,
    with_next,
    with_previous,
    with_running_count,
)


def plan_state(
    events: DataFrame, plans: Mapping[str, str] = PLAN_AFTER_EVENT
) -> DataFrame:
    """Derive the user's plan as of each event and flag whether it matches the recorded plan."""
    derived = with_last_value(
        with_slice(events), "derived_plan", lookup("event_name", plans)
    )
    matches = F.col("plan_type").eqNullSafe(F.col("derived_plan"))
    return derived.select(
        *events.columns, "derived_plan", matches.alias("plan_matches")
    )


def plan_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per run of a user's events on one recorded plan.

    A version is valid from its first event until the first event of the next version. Events with
    a null plan are skipped. Zero-duration versions caused by tied timestamps are kept.
    """
    plan_events = events.filter(F.col("plan_type").isNotNull())
    ends_version = F.coalesce(F.col("next_plan") != F.col("plan_type"), F.lit(False))
    timeline = with_next(plan_events, next_plan="plan_type", next_time="event_ts_utc")
    version = F.col("versions_ended") + F.when(ends_version, 0).otherwise(1)
    return (
        with_running_count(timeline, "versions_ended", ends_version)
        .groupBy("user_id", version.alias("version_number"), "plan_type")
        .agg(
            F.min("event_ts_utc").alias("valid_from"),
            F.max(F.when(ends_version, F.col("next_time"))).alias("valid_to"),
            F.count("*").alias("event_count"),
        )
    )


def daily_subscribers(events: DataFrame) -> DataFrame:
    """Count subscription starts, subscription ends and end-of-day subscribers for each date.

    A subscribe event from a current subscriber, or a cancel from a non-subscriber, is a no-op.
    """
    daily_counts = (
        _subscription_changes(events)
        .groupBy(event_date().alias("event_date"))
        .agg(F.count_if("starts").alias("started"), F.count_if("ends").alias("ended"))
    )
    subscribers = running_total(F.col("started") - F.col("ended"), "event_date")
    return fill_gaps(daily_counts, "event_date").withColumn("subscribers", subscribers)


def subscription_spells(events: DataFrame) -> DataFrame:
    """Return one row per subscription period, from its subscribe event to its cancel event.

    ``ended_at`` and ``days_subscribed`` are null for active subscriptions. A ``spell_number``
    above 1 indicates a reactivated subscriber.
    """
    changes = _subscription_changes(events).filter(F.col("starts") | F.col("ends"))
    return (
        with_running_count(changes, "spell_number", F.col("starts"))
        .groupBy("user_id", "spell_number")
        .agg(
            first_event_time("subscribe").alias("started_at"),
            first_event_time("cancel").alias("ended_at"),
        )
        .withColumn(
            "days_subscribed", micros_between("started_at", "ended_at") / MICROS_PER_DAY
        )
    )


def _subscription_changes(events: DataFrame) -> DataFrame:
    """Slice subscribe and cancel events and flag if each ``starts`` or ``ends`` a subscription."""
    was_subscribed = F.col("previous_name").eqNullSafe("subscribe")
    subscription_events = events.filter(is_event("subscribe", "cancel"))
    return with_previous(subscription_events, previous_name="event_name").withColumns(
        {
            "starts": is_event("subscribe") & ~was_subscribed,
            "ends": is_event("cancel") & was_subscribed,
        }
    )
