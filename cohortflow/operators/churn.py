"""Inactivity-based churn metrics. A cancellation counts as neither activity nor churn."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.events import (
    event_date,
    event_sort_key,
    first_event,
    has_churned,
    has_event,
    is_event,
    last_event_time,
)
from cohortflow.functions.numbers import percent
from cohortflow.functions.rows import explode_records, named_struct
from cohortflow.functions.times import MONTHLY
from cohortflow.lifecycle import ACTIVITY_EVENTS, CHURN_AS_OF, INACTIVE_DAYS
from cohortflow.operators.dimensions import attach_segment
from cohortflow.operators.series import fill_gaps, running_total
from cohortflow.sources.scratch import checkpoint


def user_last_activity(
    events: DataFrame, activity_events: Sequence[str] = ACTIVITY_EVENTS
) -> DataFrame:
    """Return each user's last active date. Users who were never active are omitted."""
    last_active = F.max("event_ts_utc").cast("date").alias("last_active_date")
    return events.filter(is_event(*activity_events)).groupBy("user_id").agg(last_active)


def churn_flags(
    last_activity: DataFrame,
    as_of: date = CHURN_AS_OF,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Add ``is_churned``: 1 if last active ``inactive_days`` or more before ``as_of``, else 0.

    Activity after ``as_of`` is included. Use ``churn_history`` for point-in-time churn rates.
    """
    is_churned = has_churned("last_active_date", as_of, inactive_days)
    ever_active = last_activity.filter(F.col("last_active_date").isNotNull())
    return ever_active.withColumn("is_churned", is_churned.cast("int"))


def recent_user_status(flags: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recently active users, breaking ties by ascending user id."""
    return flags.orderBy(F.desc("last_active_date"), "user_id").limit(limit)


def churn_by_cohort(
    flags: DataFrame, cohort: DataFrame | None = None, limit: int = 12
) -> DataFrame:
    """Compute churn for the latest signup months, among users with both a signup and activity.

    If ``cohort`` is omitted, ``flags`` must include a ``signup_date`` column.
    """
    users = flags if cohort is None else flags.join(cohort, "user_id")
    signup_month = MONTHLY.start_of(F.col("signup_date")).alias("signup_month")
    cohort_churn = _churn_rate(
        users.filter(F.col("signup_date").isNotNull()), signup_month
    )
    return cohort_churn.orderBy(F.desc("signup_month")).limit(limit)


def churn_by_segment(
    flags: DataFrame, dim: DataFrame | None, by: str, distinct: bool = False
) -> DataFrame:
    """Compute churn by a user attribute, among ever-active users with or without a signup."""
    return _churn_rate(attach_segment(flags, dim, by, distinct), by).orderBy(by)


def churn_by_device(flags: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Compute churn by device type. A user is counted once per matching dimension row."""
    return churn_by_segment(flags, dim, "device_type")


def _churn_rate(flags: DataFrame, by: Column | str) -> DataFrame:
    return (
        flags.groupBy(by)
        .agg(
            F.count("*").alias("total_users"),
            F.sum("is_churned").alias("churned_users"),
        )
        .withColumn("churn_rate_pct", percent("churned_users", "total_users"))
    )


def churn_history(events: DataFrame, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Compute the point-in-time churn rate at each month end, ignoring later activity.

    To avoid a row per user for every month, each user emits deltas for the months in which they
    first appear, churn and reactivate. Running totals of those deltas give the counts.
    """
    user_window = Window.partitionBy("user_id").orderBy("month")
    churn_month = F.col("lapse")
    next_active_month = F.col("comeback")
    churns = next_active_month.isNull() | (churn_month < next_active_month)
    deltas = [
        named_struct(
            month=F.col("month"),
            active=1,
            joined=F.col("is_first").cast("int"),
            churned=0,
        ),
        named_struct(month=F.when(churns, churn_month), active=0, joined=0, churned=1),
        named_struct(
            month=F.when(churns, next_active_month), active=0, joined=0, churned=-1
        ),
    ]
    monthly_deltas = (
        events.filter(is_event(*ACTIVITY_EVENTS))
        .groupBy("user_id", MONTHLY.start_of(event_date()).alias("month"))
        .agg(
            MONTHLY.start_of(F.date_add(F.max(event_date()), inactive_days)).alias(
                "lapse"
            )
        )
        .withColumns(
            {
                "is_first": F.lag("month").over(user_window).isNull(),
                "comeback": F.lead("month").over(user_window),
            }
        )
        .select(explode_records(deltas))
        .filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(*(F.sum(name).alias(name) for name in ("active", "joined", "churned")))
    )
    return (
        fill_gaps(monthly_deltas, "month", MONTHLY)
        .select(
            F.last_day("month").alias("as_of_date"),
            running_total("joined", "month").alias("total_users"),
            running_total("churned", "month").alias("churned_users"),
            running_total("active", F.desc("month")).alias("activity_ahead"),
        )
        .filter(F.col("activity_ahead") > 0)
        .drop("activity_ahead")
        .withColumn("churn_rate_pct", percent("churned_users", "total_users"))
        .orderBy("as_of_date")
    )


def inactivity_spells(
    activity: DataFrame, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Find each user's activity gaps of at least ``inactive_days``, with the return date if any.

    ``activity`` is the result of ``retention.daily_activity``. Open gaps that have not reached the
    threshold by the last date in the data are excluded.
    """
    next_date = F.lead("activity_date").over(
        Window.partitionBy("user_id").orderBy("activity_date")
    )
    gaps = checkpoint(
        activity.select(
            "user_id",
            F.col("activity_date").alias("last_active_date"),
            F.date_add("activity_date", inactive_days).alias("churn_date"),
            next_date.alias("return_date"),
        ).filter(
            F.col("return_date").isNull() | (F.col("return_date") > F.col("churn_date"))
        )
    )
    # Every user's last active date starts an open gap, so this is the last date in the data.
    end_date = gaps.agg(F.max("last_active_date")).scalar()
    return gaps.filter(F.col("churn_date") <= end_date).withColumn(
        "days_away", F.datediff("return_date", "last_active_date")
    )


def cancel_versus_inactivity(
    events: DataFrame, as_of: date = CHURN_AS_OF, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Count users who ever subscribed, by latest cancellation status and churn status."""
    status_order = F.when(is_event("subscribe", "cancel"), event_sort_key())
    is_churned = has_churned(last_event_time(*ACTIVITY_EVENTS), as_of, inactive_days)
    return (
        events.filter(is_event("cancel", *ACTIVITY_EVENTS))
        .groupBy("user_id")
        .agg(
            has_event("subscribe").alias("subscribed"),
            F.max_by(is_event("cancel"), status_order)
            .cast("int")
            .alias("is_cancelled"),
            is_churned.cast("int").alias("is_churned"),
        )
        .filter("subscribed")
        .groupBy("is_cancelled", "is_churned")
        .agg(F.count("*").alias("users"))
        .withColumn(
            "share_pct", percent("users", F.sum("users").over(Window.partitionBy()))
        )
    )


def churn_survival_curve(
    events: DataFrame, by: str = "device_type", inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Compute Kaplan-Meier survival curves, grouped by each user's ``by`` value at first activity.

    A lifetime runs from the first to the last active date. Users who were active less than
    ``inactive_days`` before the end of the data may still return, so they are right-censored.
    """
    lifetime = F.datediff("last_date", F.col("first.event_ts_utc").cast("date"))
    lifetimes = checkpoint(
        events.filter(is_event(*ACTIVITY_EVENTS))
        .groupBy("user_id")
        .agg(
            first_event(by).alias("first"),
            F.max("event_ts_utc").cast("date").alias("last_date"),
        )
        .groupBy(
            F.col("first")[by].alias(by), lifetime.alias("lifetime_days"), "last_date"
        )
        .agg(F.count("*").alias("users"))
    )
    end_date = lifetimes.agg(F.max("last_date")).scalar()
    window = Window.partitionBy(by).orderBy("lifetime_days")
    return (
        lifetimes.withColumn("gone", has_churned("last_date", end_date, inactive_days))
        .groupBy(by, "lifetime_days")
        .agg(
            F.sum("users").alias("users"),
            F.sum(F.when(F.col("gone"), F.col("users")).otherwise(0)).alias("churned"),
        )
        .withColumn("at_risk", running_total("users", F.desc("lifetime_days"), by=[by]))
        .select(
            by,
            "lifetime_days",
            "at_risk",
            "churned",
            (F.col("users") - F.col("churned")).alias("censored"),
            F.product(1 - F.col("churned") / F.col("at_risk"))
            .over(window)
            .alias("survival"),
        )
    )
