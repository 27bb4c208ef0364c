"""Active user metrics and per-user activity patterns.

Per-user windows run on daily or monthly aggregates, never on individual events.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.events import (
    event_date,
    first_event_time,
    has_churned,
    has_event,
    is_event,
    subscribed_within,
)
from cohortflow.functions.numbers import percent
from cohortflow.functions.rows import explode_records, named_struct
from cohortflow.functions.text import lookup
from cohortflow.functions.times import MONTHLY
from cohortflow.lifecycle import (
    ACTIVE_USER_WINDOWS,
    ACTIVITY_EVENTS,
    CHURN_AS_OF,
    CONVERSION_DAYS,
    INACTIVE_DAYS,
    RETENTION_DAYS,
    SUBSCRIPTION_FUNNEL,
)
from cohortflow.operators.series import fill_gaps, running_total


def rolling_active_users(activity: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness for every date.

    ``activity`` is the output of ``retention.daily_activity``. Each active day adds 1 to a rolling
    count, and subtracts 1 when it leaves the window or the user is next active, whichever is first.
    Running totals of these deltas give distinct counts without exploding each day into 30 rows.
    """
    day = F.col("activity_date")
    next_active = F.lead(day).over(Window.partitionBy("user_id").orderBy(day))
    days_counted = F.least(
        F.datediff(next_active, day), F.lit(max(ACTIVE_USER_WINDOWS.values()))
    )
    users = F.col("users")
    deltas = []
    for name, window_days in ACTIVE_USER_WINDOWS.items():
        exit_date = F.date_add(day, F.least("days_held", F.lit(window_days)))
        deltas.append(named_struct(activity_date=day, measure=name, change=users))
        deltas.append(
            named_struct(activity_date=exit_date, measure=name, change=-users)
        )

    daily_deltas = (
        activity.withColumn("days_held", days_counted)
        .groupBy(day, "days_held")
        .agg(F.count("*").alias("users"))
        .select(explode_records(deltas))
        .groupBy(day)
        .pivot("measure", list(ACTIVE_USER_WINDOWS))
        .sum("change")
        .fillna(0)
    )
    return (
        fill_gaps(daily_deltas, "activity_date")
        .select(
            day, *(running_total(name, day).alias(name) for name in ACTIVE_USER_WINDOWS)
        )
        .withColumn("activity_ahead", running_total("dau", day.desc()))
        .filter(F.col("activity_ahead") > 0)
        .select(
            day, *ACTIVE_USER_WINDOWS, percent("dau", "mau").alias("stickiness_pct")
        )
        .orderBy(day)
    )


def growth_accounting(events: DataFrame) -> DataFrame:
    """Count active, new, retained, returned and lost users per month."""
    month = F.col("activity_month")
    previous = F.col("previous")
    monthly_counts = (
        events.filter(is_event(*ACTIVITY_EVENTS))
        .select("user_id", MONTHLY.start_of(event_date()).alias("activity_month"))
        .distinct()
        .withColumn(
            "previous", F.lag(month).over(Window.partitionBy("user_id").orderBy(month))
        )
        .groupBy(month)
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(previous.isNull()).alias("new_users"),
            F.count_if(MONTHLY.plus(previous, 1) == month).alias("retained_users"),
            F.count_if(MONTHLY.plus(previous, 1) < month).alias("returned_users"),
        )
    )
    previous_active_users = F.lag("active_users", default=0).over(Window.orderBy(month))
    return fill_gaps(monthly_counts, "activity_month", MONTHLY).withColumn(
        "lost_users", previous_active_users - F.col("retained_users")
    )


def power_user_curve(activity: DataFrame) -> DataFrame:
    """Compute the monthly distribution of active days, which averages like stickiness hide.

    ``activity`` is the output of ``retention.daily_activity``. ``at_least_pct`` is the share of
    the month's users who were active on that many days or more.
    """
    monthly_users = F.sum("users").over(Window.partitionBy("activity_month"))
    cumulative_users = running_total(
        "users", F.desc("active_days"), by=["activity_month"]
    )
    return (
        activity.withColumn("activity_month", MONTHLY.start_of(F.col("activity_date")))
        .groupBy("user_id", "activity_month")
        .agg(F.count("*").cast("int").alias("active_days"))
        .groupBy("activity_month", "active_days")
        .agg(F.count("*").alias("users"))
        .withColumn("share_pct", percent("users", monthly_users))
        .withColumn("at_least_pct", percent(cumulative_users, monthly_users))
    )


def early_use_outcomes(
    events: DataFrame, as_of: date = CHURN_AS_OF, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Compute conversion, day-30 retention and churn by days of feature use in the first week."""
    day_number = F.col("day_number")
    churned = has_churned("last_active_date", as_of, inactive_days)
    users = F.count("*")
    return (
        _user_days(events.filter(is_event("signup", *ACTIVITY_EVENTS)))
        .filter(day_number.isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("used_feature") & day_number.between(0, 6)).alias(
                "feature_days"
            ),
            F.min("signup_time").alias("signup_time"),
            F.min("subscribe_time").alias("subscribe_time"),
            F.bool_or(F.col("active") & (day_number == 30)).alias("active_d30"),
            F.max(F.when(F.col("active"), F.col("day"))).alias("last_active_date"),
        )
        .groupBy(F.col("feature_days").cast("int").alias("feature_days"))
        .agg(
            users.alias("users"),
            percent(F.count_if(subscribed_within(CONVERSION_DAYS)), users).alias(
                "converted_pct"
            ),
            percent(F.count_if("active_d30"), users).alias("d30_active_pct"),
            percent(F.count_if(churned), F.count("last_active_date")).alias(
                "churned_pct"
            ),
        )
    )


def user_lifecycle_mart(
    events: DataFrame,
    days: Sequence[int] = RETENTION_DAYS,
    as_of: date = CHURN_AS_OF,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Return one row per user with their funnel, retention and churn facts."""
    day, active = F.col("day"), F.col("active")
    window = Window.partitionBy("user_id").orderBy(day)
    active_yesterday = (
        F.lag(F.when(active, day)).over(window).eqNullSafe(F.date_sub(day, 1))
    )
    streak_start = F.max(F.when(F.col("starts_streak"), day)).over(window)
    streak = F.when(active, F.datediff(day, streak_start) + 1).otherwise(0)
    signup_date = F.min("signup_time").cast("date")
    last_active_date = F.max(F.when(active, day))
    active_on = {n: F.bool_or(active & (F.col("day_number") == n)) for n in days}
    return (
        _user_days(events)
        .withColumn("starts_streak", active & ~active_yesterday)
        .withColumn("streak", streak)
        .groupBy("user_id")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.get(F.lit(list(SUBSCRIPTION_FUNNEL.events)), F.max("step")).alias(
                "furthest_step"
            ),
            signup_date.alias("signup_date"),
            F.count_if(active).cast("int").alias("active_days"),
            last_active_date.alias("last_active_date"),
            F.max("streak").alias("longest_streak"),
            *(
                F.when(signup_date.isNotNull(), active_on[n]).alias(f"active_d{n}")
                for n in days
            ),
            has_churned(last_active_date, as_of, inactive_days)
            .cast("int")
            .alias("is_churned"),
        )
    )


def _user_days(events: DataFrame) -> DataFrame:
    """Aggregate events by user and ``day``. ``day_number`` is days since signup, if any."""
    step = lookup(
        "event_name", {name: i for i, name in enumerate(SUBSCRIPTION_FUNNEL.events)}
    )
    signup_date = F.min("signup_time").over(Window.partitionBy("user_id")).cast("date")
    return (
        events.groupBy("user_id", event_date().alias("day"))
        .agg(
            F.count("*").alias("event_count"),
            F.max(step).alias("step"),
            has_event(*ACTIVITY_EVENTS).alias("active"),
            has_event("feature_use").alias("used_feature"),
            first_event_time("signup").alias("signup_time"),
            first_event_time("subscribe").alias("subscribe_time"),
        )
        .withColumn("day_number", F.datediff("day", signup_date))
    )
