"""Conversion rates by market, device and signup cohort.

Segment reports take either milestones and the user dimension, or ``dimensions.user_facts`` alone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.events import (
    first_event,
    has_event,
    is_event,
    platform,
    subscribed_within,
)
from cohortflow.functions.numbers import percent, integer_divide, wilson_interval
from cohortflow.functions.rows import explode_records, named_struct
from cohortflow.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MONTHLY,
    micros_between,
)
from cohortflow.lifecycle import (
    CONVERSION_DAYS,
    PLATFORM_OF_DEVICE,
    SUBSCRIPTION_FUNNEL,
    Funnel,
)
from cohortflow.operators.dimensions import attach_segment, dim_users_unique, user_facts
from cohortflow.operators.funnel import step_user_counts
from cohortflow.operators.quantiles import exact_quantiles
from cohortflow.sources.scratch import checkpoint

_RATE = "landing_to_subscribe_pct"


def conversion_by_segment(
    milestones: DataFrame, dim: DataFrame | None, by: str, distinct: bool = False
) -> DataFrame:
    """Compute the landing-to-subscribe rate for each value of the user attribute ``by``."""
    return (
        attach_segment(milestones, dim, by, distinct)
        .groupBy(by)
        .agg(
            F.count("landing_time").alias("landing_users"),
            F.count("subscribe_time").alias("subscribed_users"),
        )
        .withColumn(_RATE, percent("subscribed_users", "landing_users"))
    )


def conversion_by_country(
    milestones: DataFrame,
    dim: DataFrame | None = None,
    limit: int = 5,
    ascending: bool = False,
) -> DataFrame:
    """Return the top countries by conversion rate, or the bottom ones if ``ascending``.

    Countries with no landing users have a null rate and sort first, or last if ``ascending``.
    """
    order = F.asc_nulls_last(_RATE) if ascending else F.desc_nulls_first(_RATE)
    return (
        conversion_by_segment(milestones, dim, "country")
        .orderBy(order, "country")
        .limit(limit)
    )


def conversion_by_device(
    milestones: DataFrame, dim: DataFrame | None = None
) -> DataFrame:
    """Compute conversion by device type, highest first. Users count once per dimension row."""
    devices = conversion_by_segment(milestones, dim, "device_type")
    return devices.orderBy(F.desc_nulls_first(_RATE), "device_type")


def conversion_by_platform(
    events: DataFrame, platforms: Mapping[str, str] = PLATFORM_OF_DEVICE
) -> DataFrame:
    """Compute conversion by platform. Users count once per platform they used."""
    facts = user_facts(
        events.withColumn("platform", platform(platforms)), by=["platform"]
    )
    return conversion_by_segment(facts, None, "platform")


def market_comparison(events: DataFrame, z: float = 1.96) -> DataFrame:
    """Compare each country's conversion rate with the overall rate using a Wilson interval.

    Each user is counted once, in the country of their first landing event.
    """
    countries = checkpoint(
        events.filter(is_event("landing_page", "subscribe"))
        .groupBy("user_id")
        .agg(
            first_event("country", where=is_event("landing_page")).alias("landing"),
            has_event("subscribe").alias("converted"),
        )
        .filter(F.col("landing").isNotNull())
        .groupBy(F.col("landing.country").alias("country"))
        .agg(
            F.count("*").alias("landing_users"),
            F.count_if("converted").alias("converted_users"),
        )
    )
    overall = countries.agg(F.sum("converted_users") / F.sum("landing_users")).scalar()
    low, high = wilson_interval(F.col("converted_users"), F.col("landing_users"), z)
    verdict = (
        F.when(low > overall, "better")
        .when(high < overall, "worse")
        .otherwise("unclear")
    )
    return countries.withColumns(
        {"rate_low": low, "rate_high": high, "verdict": verdict}
    )


def funnel_cube(events: DataFrame) -> DataFrame:
    """Cube the funnel counts by the country, device and month of each user's first event.

    A rolled-up attribute is shown as ``*`` and sets its bit in ``rollup_level``.
    """
    funnel = SUBSCRIPTION_FUNNEL
    attributes = ["country", "device_type", "first_month"]
    first_month = F.substring(F.col("first_seen_at").cast("date").cast("string"), 1, 7)
    # The cube expands each input row eight times, so pre-aggregate users to its finest grain.
    base_counts = (
        dim_users_unique(events, funnel.steps)
        .groupBy("country", "device_type", first_month.alias("first_month"))
        .agg(*step_user_counts(funnel))
    )
    count_columns = base_counts.columns[len(attributes) :]
    return (
        base_counts.cube(*attributes)
        .agg(
            F.grouping_id().alias("level"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .select(
            F.col("level").cast("int").alias("rollup_level"),
            *(F.coalesce(name, F.lit("*")).alias(name) for name in attributes),
            *count_columns,
            percent("subscribed_users", "landing_users").alias(_RATE),
        )
    )


def step_hours_by_device(
    events: DataFrame, funnel: Funnel = SUBSCRIPTION_FUNNEL
) -> DataFrame:
    """Compute exact percentiles of the hours between steps, by the later step's device."""
    transitions = (
        named_struct(
            to_step=b.event,
            device_type=F.col(b.label)["device_type"],
            micros=_micros_between_events(a.label, b.label),
        )
        for a, b in funnel.moves
    )
    durations = _first_step_events(events, funnel).select(explode_records(transitions))
    percentiles = {f"p{p}_hours": p / 100 for p in (25, 50, 75, 90)}
    return exact_quantiles(
        durations, "micros", percentiles, by=["to_step", "device_type"]
    ).select(
        "to_step",
        "device_type",
        F.col("sample_size").alias("users"),
        *(
            (F.col(name).cast("double") / MICROS_PER_HOUR).alias(name)
            for name in percentiles
        ),
    )


def cross_device_conversion(events: DataFrame) -> DataFrame:
    """Count subscribers by first landing and subscribe device, with median hours to convert."""
    journeys = _first_step_events(
        events, Funnel.of("landing_page", "subscribe")
    ).select(
        F.col("landing_page.device_type").alias("landing_device"),
        F.col("subscribe.device_type").alias("subscribe_device"),
        _micros_between_events("landing_page", "subscribe").alias("micros"),
    )
    group_keys = ["landing_device", "subscribe_device"]
    landing_device_total = F.sum("sample_size").over(
        Window.partitionBy("landing_device")
    )
    return exact_quantiles(journeys, "micros", {"median": 0.5}, by=group_keys).select(
        *group_keys,
        F.col("sample_size").alias("users"),
        percent("sample_size", landing_device_total).alias("share_pct"),
        (F.col("median").cast("double") / MICROS_PER_HOUR).alias("median_hours"),
    )


def _first_step_events(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Return each user's first event time and device per step, in columns named by step label."""
    first_events = (
        first_event("device_type", where=is_event(step.event)).alias(step.label)
        for step in funnel.steps
    )
    return events.filter(is_event(*funnel.events)).groupBy("user_id").agg(*first_events)


def _micros_between_events(start: str, end: str) -> Column:
    return micros_between(F.col(start)["event_ts_utc"], F.col(end)["event_ts_utc"])


def cohort_conversion(
    milestones: DataFrame, within_days: int = CONVERSION_DAYS, limit: int = 12
) -> DataFrame:
    """Compute conversion within ``within_days`` for the most recent monthly signup cohorts."""
    converted_column = f"subscribed_within_{within_days}d"
    return (
        _monthly_conversion(milestones, within_days, "signed_users", converted_column)
        .withColumn(
            f"pct_{converted_column}", percent(converted_column, "signed_users")
        )
        .orderBy(F.desc("signup_month"))
        .limit(limit)
    )


def restated_cohort_conversion(
    before: DataFrame, after: DataFrame, within_days: int = CONVERSION_DAYS
) -> DataFrame:
    """Compare monthly cohort conversion between two versions of the milestones."""
    old = _monthly_conversion(before, within_days, "signed_before", "converted_before")
    new = _monthly_conversion(after, within_days, "signed_after", "converted_after")
    restated = (F.col("signed_before") != F.col("signed_after")) | (
        F.col("converted_before") != F.col("converted_after")
    )
    return (
        old.join(new, "signup_month", "full")
        .fillna(0)
        .select(
            "signup_month",
            "signed_before",
            "converted_before",
            percent("converted_before", "signed_before").alias("pct_before"),
            "signed_after",
            "converted_after",
            percent("converted_after", "signed_after").alias("pct_after"),
            restated.alias("restated"),
        )
    )


def conversion_curve(milestones: DataFrame, days: int = CONVERSION_DAYS) -> DataFrame:
    """Compute each monthly cohort's cumulative conversion from 0 to ``days`` days after signup."""
    # Round the delay up to whole days; subscribing before signup counts as day 0.
    delay = F.greatest(micros_between("signup_time", "subscribe_time"), F.lit(0))
    converted_on = F.when(
        subscribed_within(days),
        integer_divide(delay + (MICROS_PER_DAY - 1), MICROS_PER_DAY),
    )
    converted_users = F.when(
        F.col("converted_on") <= F.col("days_since_signup"), F.col("users")
    )
    return (
        _with_signup_month(milestones)
        .groupBy("signup_month", converted_on.alias("converted_on"))
        .agg(F.count("*").alias("users"))
        .withColumn("days_since_signup", F.explode(F.sequence(F.lit(0), F.lit(days))))
        .groupBy("signup_month", "days_since_signup")
        .agg(
            F.sum("users").alias("signed_users"),
            F.sum(converted_users.otherwise(0)).alias("subscribed_users"),
        )
        .withColumn("subscribed_pct", percent("subscribed_users", "signed_users"))
    )


def _monthly_conversion(
    milestones: DataFrame, within_days: int, signup_column: str, converted_column: str
) -> DataFrame:
    return (
        _with_signup_month(milestones)
        .groupBy("signup_month")
        .agg(
            F.count("*").alias(signup_column),
            F.count_if(subscribed_within(within_days)).alias(converted_column),
        )
    )


def _with_signup_month(milestones: DataFrame) -> DataFrame:
    signed_up = milestones.filter(F.col("signup_time").isNotNull())
    return signed_up.withColumn("signup_month", MONTHLY.start_of(F.col("signup_time")))
