"""User journey analysis: event transitions, paths and sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.events import (
    event_sort_key,
    first_event,
    has_event,
    is_event,
    last_event,
)
from cohortflow.functions.numbers import percent
from cohortflow.functions.rows import named_struct
from cohortflow.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
)
from cohortflow.lifecycle import LIFECYCLE_EVENTS, SESSION_GAP_MINUTES
from cohortflow.operators.quantiles import quantiles_of_counts
from cohortflow.operators.timeline import with_next
from cohortflow.sources.scratch import checkpoint


def classify_users(events: DataFrame) -> DataFrame:
    """Assign each user a ``user_type`` based on which events they have, regardless of order."""
    user_type = (
        F.when(has_event("subscribe") & has_event("cancel"), "subscriber_churn")
        .when(has_event("subscribe"), "subscriber_active")
        .when(has_event("start_trial"), "trial_only")
        .when(has_event("signup"), "signup_drop")
        .otherwise("bounce")
    )
    return events.groupBy("user_id").agg(user_type.alias("user_type"))


def event_gaps(events: DataFrame) -> DataFrame:
    """Add ``seconds_to_next``, the time to the user's next event; null for their last event."""
    seconds = micros_between("event_ts_utc", "next_time") / MICROS_PER_SECOND
    return with_next(events, next_time="event_ts_utc").select(
        *events.columns, seconds.alias("seconds_to_next")
    )


def event_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, distinct users and median duration of each event-to-event transition."""
    group_keys = ["from_event", "to_event"]
    # Compute both grouping sets in one pass so the events are sorted only once.
    counts = checkpoint(
        with_next(events, to_event="event_name", next_time="event_ts_utc")
        .filter(F.col("to_event").isNotNull())
        .withColumnRenamed("event_name", "from_event")
        .withColumn("value", micros_between("event_ts_utc", "next_time"))
        .groupingSets(
            [[*group_keys, "user_id"], [*group_keys, "value"]],
            *group_keys,
            "user_id",
            "value",
        )
        .agg(F.count("*").alias("n"))
    )
    is_user_row = F.col("value").isNull()
    user_counts = (
        counts.filter(is_user_row).groupBy(*group_keys).agg(F.count("*").alias("users"))
    )
    outgoing_total = F.sum("sample_size").over(Window.partitionBy("from_event"))
    return (
        quantiles_of_counts(counts.filter(~is_user_row), {"median": 0.5}, by=group_keys)
        .join(user_counts, group_keys)
        .select(
            *group_keys,
            F.col("sample_size").alias("transitions"),
            "users",
            percent("sample_size", outgoing_total).alias("share_pct"),
            (F.col("median").cast("double") / MICROS_PER_SECOND).alias(
                "median_seconds"
            ),
        )
    )


def journey_paths(
    events: DataFrame, names: Sequence[str] = LIFECYCLE_EVENTS
) -> DataFrame:
    """Rank journeys (event names in order of first occurrence) by user count.

    A journey contains each known event name at most once, so eight names yield fewer than 110,000
    distinct journeys. This bounds the input to the final unpartitioned ranking window.
    """
    first_events = (
        named_struct(place=F.min(F.when(is_event(n), event_sort_key())), name=n)
        for n in names
    )
    observed_events = F.filter("firsts", lambda event: event["place"].isNotNull())
    return (
        events.groupBy("user_id")
        .agg(F.array(*first_events).alias("firsts"))
        .groupBy(
            F.array_join(F.sort_array(observed_events)["name"], ">").alias("journey")
        )
        .agg(F.count("*").alias("users"))
        .withColumns(
            {
                "share_pct": percent(
                    "users", F.sum("users").over(Window.partitionBy())
                ),
                "journey_rank": F.rank().over(Window.orderBy(F.desc("users"))),
            }
        )
    )


def user_sessions(
    events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity longer than ``gap_minutes``.

    Events in one time bucket of that length always share a session, so they are pre-aggregated
    before the shuffle. The window then processes at most 48 half-hour buckets per user and day.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    window = Window.partitionBy("user_id").orderBy("slot")
    idle_micros = micros_between(F.lag("end").over(window), "start")
    entry_event = first_event("event_name")
    exit_event = last_event("event_name")
    return (
        events.groupBy("user_id", floor_time("event_ts_utc", gap_micros).alias("slot"))
        .agg(
            entry_event["event_ts_utc"].alias("start"),
            entry_event["event_name"].alias("entry_event"),
            exit_event["event_ts_utc"].alias("end"),
            exit_event["event_name"].alias("exit_event"),
            F.count("*").alias("event_count"),
            has_event("subscribe").alias("subscribed"),
        )
        .withColumn("starts_session", F.coalesce(idle_micros > gap_micros, F.lit(True)))
        .withColumn("session_number", F.count_if("starts_session").over(window))
        .groupBy("user_id", "session_number")
        .agg(
            F.min("start").alias("session_start"),
            F.max("end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.min_by("entry_event", "start").alias("entry_event"),
            F.max_by("exit_event", "start").alias("exit_event"),
            F.bool_or("subscribed").alias("subscribed"),
        )
    )
