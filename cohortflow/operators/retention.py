"""Retention analysis for signup cohorts.

Events are pre-aggregated to one row per user and period, so even the highest-volume account
contributes at most one row per calendar period to a join or window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from cohortflow.functions.events import event_date, has_event, is_event
from cohortflow.functions.numbers import percent
from cohortflow.functions.times import WEEKLY, Period
from cohortflow.lifecycle import ACTIVITY_EVENTS, RETENTION_DAYS
from cohortflow.operators.dimensions import (
    attach_segment,
    group_with_salt,
    propagate_user_facts,
    user_facts_window,
)
from cohortflow.operators.series import fill_gaps, running_total


def daily_activity(
    events: DataFrame, activity_events: Sequence[str] = ACTIVITY_EVENTS
) -> DataFrame:
    """Return one row per user and calendar date on which they were active."""
    activity = events.filter(is_event(*activity_events))
    return activity.select("user_id", event_date().alias("activity_date")).distinct()


def signup_cohort(events: DataFrame, cohort_event: str = "signup") -> DataFrame:
    """Return each user's first signup date, excluding users who never signed up."""
    signups = events.filter(is_event(cohort_event))
    return signups.groupBy("user_id").agg(
        F.min("event_ts_utc").cast("date").alias("signup_date")
    )


def activity_offsets(cohort: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each signed-up user's active dates with a signed ``day_number`` since signup."""
    day_number = F.datediff("activity_date", "signup_date").alias("day_number")
    return cohort.join(activity, "user_id").select(
        "user_id", "signup_date", "activity_date", day_number
    )


def offsets_from_events(events: DataFrame) -> DataFrame:
    """Compute ``activity_offsets`` in one scan of the events, without materializing its inputs."""
    relevant_events = events.filter(is_event("signup", *ACTIVITY_EVENTS))
    by_day = relevant_events.groupBy("user_id", event_date().alias("activity_date"))
    return (
        _with_day_number(by_day, Window.partitionBy("user_id"))
        .filter(F.col("day_number").isNotNull())
        .select("user_id", "signup_date", "activity_date", "day_number")
    )


def _with_day_number(by_day: GroupedData, user_window: WindowSpec) -> DataFrame:
    """Return one row per group, with ``day_number`` set if a signed-up user was active that day."""
    day = F.col("activity_date")
    flags = has_event("signup").alias("signed_up"), has_event(*ACTIVITY_EVENTS).alias(
        "active"
    )
    return (
        by_day.agg(*flags)
        .withColumn(
            "signup_date", F.min(F.when(F.col("signed_up"), day)).over(user_window)
        )
        .withColumn(
            "day_number", F.when(F.col("active"), F.datediff(day, "signup_date"))
        )
    )


def retention_matrix(
    offsets: DataFrame, days: Sequence[int] = RETENTION_DAYS, limit: int = 30
) -> DataFrame:
    """Compute day-N retention for the latest signup dates, for each N in ``days``.

    A user is retained if active on exactly day N. The denominator is the number of users active
    on day 0, not the cohort size, and a retained user need not have been active on day 0. A rate
    can therefore exceed 100%, and is null if no users were active on day 0.
    """
    return (
        offsets.groupBy("signup_date")
        .agg(*_active_user_counts(days))
        .select("*", *_retention_rates(days))
        .orderBy(F.desc("signup_date"))
        .limit(limit)
    )


def retention_by_segment(
    offsets: DataFrame, dim: DataFrame, by: str, days: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Compute the ``retention_matrix`` rates across all cohorts, segmented by a user attribute.

    A user counts once in each segment they belong to, with all of their activity.
    """
    per_user = offsets.groupBy("user_id").agg(*_active_user_counts(days))
    return _pooled_retention_rates(
        attach_segment(per_user, dim, by, distinct=True), by, days
    )


def retention_by_device(
    offsets: DataFrame, dim: DataFrame, days: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    return retention_by_segment(offsets, dim, "device_type", days)


def segment_retention_from_events(
    events: DataFrame, by: str, days: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Compute ``retention_by_segment`` in one scan of the events instead of three."""
    df = events.withColumn("activity_date", event_date())
    daily = _with_day_number(
        group_with_salt(df, [by], ["activity_date"]), user_facts_window()
    )
    day = F.col("day_number")
    facts = {
        name: day.eqNullSafe(n).cast("int")
        for name, n in _retention_day_columns(days).items()
    }
    facts["ever_active"] = day.isNotNull()
    users = propagate_user_facts(
        daily.withColumns(facts), [by], dict.fromkeys(facts, F.max)
    )
    return _pooled_retention_rates(users.filter("ever_active"), by, days)


def _pooled_retention_rates(
    users: DataFrame, by: str, days: Sequence[int]
) -> DataFrame:
    totals = users.groupBy(by).agg(
        *(F.sum(name).alias(name) for name in _retention_day_columns(days))
    )
    return totals.select(by, *_retention_rates(days)).orderBy(by)


def _retention_day_columns(days: Sequence[int]) -> dict[str, int]:
    return {"d0_users": 0} | {f"d{day}_retained": day for day in days}


def _active_user_counts(days: Sequence[int]) -> list[Column]:
    # Offsets are unique per user and day, so row counts equal distinct user counts.
    day_number = F.col("day_number")
    return [
        F.count_if(day_number == day).alias(name)
        for name, day in _retention_day_columns(days).items()
    ]


def _retention_rates(days: Sequence[int]) -> list[Column]:
    return [
        percent(f"d{day}_retained", "d0_users").alias(f"d{day}_retention_pct")
        for day in days
    ]


def retention_triangle(
    events: DataFrame, period: Period, activity_events: Sequence[str] = ACTIVITY_EVENTS
) -> DataFrame:
    """Return one row per signup ``cohort`` and ``age`` in periods, through the data's last period.

    ``cohort_users`` is the cohort size, ``active_users`` counts users active at exactly that age,
    and ``remaining_users`` counts users active at that age or later. Activity before the cohort's
    signup period is ignored.
    """
    user_window = Window.partitionBy("user_id")
    start = F.col("start")
    counts = (
        events.filter(is_event("signup", *activity_events))
        .groupBy("user_id", period.start_of(F.col("event_ts_utc")).alias("start"))
        .agg(
            has_event("signup").alias("signed_up"),
            has_event(*activity_events).alias("active"),
        )
        .withColumns(
            {
                "cohort": F.min(F.when(F.col("signed_up"), start)).over(user_window),
                "last_active": F.max(F.when(F.col("active"), start)).over(user_window),
            }
        )
        .groupBy("cohort", "start")
        .agg(
            F.count_if(start == F.col("cohort")).alias("joined"),
            F.count_if("active").alias("active_users"),
            F.count_if(start == F.col("last_active")).alias("left"),
        )
        # Users without a signup have no cohort, but their activity still extends the date range.
        .withColumn("horizon", F.max("start").over(Window.partitionBy()))
        .filter(start >= F.col("cohort"))
    )
    return fill_gaps(
        counts, "start", period, by=["cohort", "horizon"], through="horizon"
    ).select(
        "cohort",
        period.between(F.col("cohort"), start).alias("age"),
        running_total("joined", "start", by=["cohort"]).alias("cohort_users"),
        "active_users",
        running_total("left", F.desc("start"), by=["cohort"]).alias("remaining_users"),
    )


def weekly_retention_triangle(events: DataFrame) -> DataFrame:
    """Return the weekly retention triangle with retention percentages. Weeks start on Monday."""
    return (
        retention_triangle(events, WEEKLY)
        .withColumnsRenamed({"cohort": "signup_week", "age": "week_number"})
        .withColumn("retention_pct", percent("active_users", "cohort_users"))
    )
