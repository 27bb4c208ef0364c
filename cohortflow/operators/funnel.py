"""Unordered funnel metrics, where steps can occur in any order.

Each step's first timestamp is computed independently, so a later step can have more users than an
earlier one, rates can exceed 100% and durations can be negative. See ``ordered_funnel`` for the
strict variant. Reports take ``milestones``, the output of ``user_milestones``, so they can share
a single pass over the events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.events import (
    event_date,
    first_event_time,
    has_event,
    is_event,
)
from cohortflow.functions.numbers import percent, rounded_ratio
from cohortflow.functions.rows import explode_records, named_struct
from cohortflow.functions.times import MICROS_PER_HOUR, hours_between, micros_between
from cohortflow.lifecycle import SUBSCRIPTION_FUNNEL, Funnel, Step
from cohortflow.operators.quantiles import exact_quantiles
from cohortflow.sources.scratch import checkpoint

_SIGNUP, _VERIFY, _TRIAL, _SUBSCRIBE = SUBSCRIPTION_FUNNEL.steps[1:]
_FEATURE_USE = Step("feature_use", "feature")


def user_milestones(
    events: DataFrame,
    funnel: Funnel = SUBSCRIPTION_FUNNEL,
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Return each step's first timestamp per user and ``by`` group, or null if never reached."""
    step_times = (
        first_event_time(step.event).alias(step.time) for step in funnel.steps
    )
    return events.groupBy("user_id", *by).agg(*step_times)


def funnel_counts(
    milestones: DataFrame, funnel: Funnel = SUBSCRIPTION_FUNNEL
) -> DataFrame:
    """Return one row with the number of users who reached each step."""
    return milestones.agg(*step_user_counts(funnel)).withColumnsRenamed(
        dict(funnel.count_headings)
    )


def funnel_conversion(
    milestones: DataFrame, funnel: Funnel = SUBSCRIPTION_FUNNEL
) -> DataFrame:
    """Return one row with each step's user count and conversion rate from the previous step."""
    entry_count, *later_counts = step_user_counts(funnel)
    pairs = zip(later_counts, _step_conversion_rates(funnel), strict=True)
    return milestones.agg(entry_count, *(column for pair in pairs for column in pair))


def funnel_dropoff(
    milestones: DataFrame, funnel: Funnel = SUBSCRIPTION_FUNNEL
) -> DataFrame:
    """Return one row with the drop-off count after each step; null if there are no users."""
    return milestones.agg(*_step_dropoff_counts(funnel))


def funnel_dropoff_pct(
    milestones: DataFrame, funnel: Funnel = SUBSCRIPTION_FUNNEL
) -> DataFrame:
    """Return one row per step, except the last, with its drop-off rate."""
    return (
        step_table(milestones, funnel)
        .filter(F.col("step_index") < len(funnel.steps))
        .drop("conversion_pct")
        .withColumn("dropped_pct", percent("dropped", "users"))
    )


def step_table(
    milestones: DataFrame, funnel: Funnel = SUBSCRIPTION_FUNNEL, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per step with its user count, step conversion rate and drop-off count."""
    steps = funnel.steps
    rows = [
        named_struct(
            step_index=index,
            step=step.event,
            users=F.count(step.time),
            conversion_pct=(
                _conversion_rate(previous_step, step) if previous_step else None
            ),
            dropped=F.count_if(_dropped_off(step, next_step)) if next_step else None,
        )
        for index, (previous_step, step, next_step) in enumerate(
            zip((None, *steps[:-1]), steps, (*steps[1:], None), strict=True), start=1
        )
    ]
    return (
        milestones.groupBy(*by)
        .agg(F.array(*rows).alias("steps"))
        .select(*by, F.inline("steps"))
    )


def daily_funnel(events: DataFrame, funnel: Funnel = SUBSCRIPTION_FUNNEL) -> DataFrame:
    """Compute ``step_table`` for each ``event_date``, using only that date's events."""
    step_events = events.filter(is_event(*funnel.events))
    milestones = user_milestones(
        step_events, funnel, by=[event_date().alias("event_date")]
    )
    return step_table(milestones, funnel, by=["event_date"])


def step_durations(
    milestones: DataFrame, funnel: Funnel = SUBSCRIPTION_FUNNEL
) -> DataFrame:
    """Compute each user's signed hours between consecutive steps; null if either is missing."""
    hours = (
        hours_between(a.time, b.time).alias(
            funnel.heading(f"hours_{a.label}_to_{b.label}")
        )
        for a, b in funnel.moves
    )
    return milestones.select("user_id", *hours)


def duration_rows(
    milestones: DataFrame, funnel: Funnel = SUBSCRIPTION_FUNNEL
) -> DataFrame:
    """Return ``to_step`` and signed ``micros`` per user and pair of consecutive steps reached."""
    transitions = (
        named_struct(to_step=b.event, micros=micros_between(a.time, b.time))
        for a, b in funnel.moves
    )
    return milestones.select(explode_records(transitions)).filter(
        F.col("micros").isNotNull()
    )


def median_step_hours(
    milestones: DataFrame, funnel: Funnel = SUBSCRIPTION_FUNNEL
) -> DataFrame:
    """Return one row with the exact median hours between consecutive steps, to two decimals."""
    durations = duration_rows(milestones, funnel)
    medians = exact_quantiles(durations, "micros", {"median": 0.5}, by=["to_step"])
    return medians.withColumn(
        "hours", rounded_ratio(F.col("median"), MICROS_PER_HOUR)
    ).agg(
        *(
            F.max(F.when(F.col("to_step") == b.event, F.col("hours"))).alias(
                funnel.heading(f"med_{a.label}_to_{b.label}_hrs")
            )
            for a, b in funnel.moves
        )
    )


def signup_to_subscription(milestones: DataFrame) -> DataFrame:
    """Return one row with all subscribers as a percentage of all users who signed up."""
    return milestones.agg(
        F.count(_SIGNUP.time).alias("signup_users"),
        F.count(_SUBSCRIBE.time).alias("subscribed_users"),
        _conversion_rate(_SIGNUP, _SUBSCRIBE).alias("signup_to_subscribe_pct"),
    )


def kpi_summary(milestones: DataFrame) -> DataFrame:
    """Return one row with the verification-to-trial rate and the median hours to verify."""
    step_times = checkpoint(milestones.select(_SIGNUP.time, _VERIFY.time, _TRIAL.time))
    delay = median_step_hours(step_times, Funnel((_SIGNUP, _VERIFY)))
    activation = step_times.agg(
        _conversion_rate(_VERIFY, _TRIAL).alias("activation_rate_pct")
    )
    return activation.withColumn("verification_delay_hrs", delay.scalar())


def engagement_gap(
    events: DataFrame, present: str = "signup", absent: str = "feature_use"
) -> DataFrame:
    """Return one row counting users who have a ``present`` event but no ``absent`` event."""
    funnel = Funnel.of(present, absent)
    return user_milestones(events.filter(is_event(present, absent)), funnel).agg(
        _engagement_gap_count(*funnel.steps)
    )


def engagement_gap_users(events: DataFrame) -> DataFrame:
    """Return users who signed up but never used a feature, with their funnel progress."""
    return (
        events.groupBy("user_id")
        .agg(
            first_event_time("signup").alias("signup_time"),
            F.max("event_ts_utc").alias("last_seen_at"),
            has_event("verify_email").alias("verified"),
            has_event("start_trial").alias("started_trial"),
            has_event("feature_use").alias("engaged"),
        )
        .filter(F.col("signup_time").isNotNull() & ~F.col("engaged"))
        .drop("engaged")
    )


def funnel_overview(events: DataFrame) -> DataFrame:
    """Return counts, conversion, drop-off, median hours and the engagement gap in one row."""
    funnel = SUBSCRIPTION_FUNNEL
    milestones = checkpoint(
        user_milestones(events, Funnel((*funnel.steps, _FEATURE_USE)))
    )
    medians = median_step_hours(milestones, funnel).select(F.struct("*"))
    counts = milestones.agg(
        *step_user_counts(funnel),
        *_step_conversion_rates(funnel),
        *_step_dropoff_counts(funnel),
        _engagement_gap_count(_SIGNUP, _FEATURE_USE),
    )
    *step_columns, gap_column = counts.columns
    return counts.withColumn("medians", medians.scalar()).select(
        *step_columns, "medians.*", gap_column
    )


def step_user_counts(funnel: Funnel) -> list[Column]:
    """Return aggregate expressions over milestones that count the users who reached each step."""
    return [
        F.count(s.time).alias(funnel.heading(f"{s.label}_users")) for s in funnel.steps
    ]


def _step_conversion_rates(funnel: Funnel) -> list[Column]:
    return [
        _conversion_rate(a, b).alias(funnel.heading(f"{a.label}_to_{b.label}_pct"))
        for a, b in funnel.moves
    ]


def _step_dropoff_counts(funnel: Funnel) -> list[Column]:
    return [
        F.sum(_dropped_off(a, b).cast("int")).alias(
            funnel.heading(f"dropped_after_{a.label}")
        )
        for a, b in funnel.moves
    ]


def _engagement_gap_count(present: Step, absent: Step) -> Column:
    return F.count_if(_dropped_off(present, absent)).alias(
        "users_with_no_early_engagement"
    )


def _conversion_rate(step: Step, next_step: Step) -> Column:
    return percent(F.count(next_step.time), F.count(step.time))


def _dropped_off(step: Step, next_step: Step) -> Column:
    return F.col(step.time).isNotNull() & F.col(next_step.time).isNull()
