"""Approximate reports built from mergeable, bounded-size sketches, for interactive use."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.events import event_date, is_event
from cohortflow.functions.times import MICROS_PER_HOUR, MONTHLY
from cohortflow.lifecycle import (
    ACTIVE_USER_WINDOWS,
    ACTIVITY_EVENTS,
    SUBSCRIPTION_FUNNEL,
    Funnel,
)
from cohortflow.operators.funnel import duration_rows, step_table, user_milestones

# HyperLogLog with 2**14 registers: at most 16 kB, with a standard error of 0.8%.
_HLL_BITS = 14
# Theta sketches of 2**16 hashes: at most 1 MB, with a standard error of 0.4%.
_THETA_BITS = 16
# Quantile estimates have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
# Per-partition frequent-item sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the active users for each ``activity_date``."""
    return (
        events.filter(is_event(*ACTIVITY_EVENTS))
        .groupBy(event_date().alias("activity_date"))
        .agg(F.hll_sketch_agg("user_id", _HLL_BITS).alias("sketch"))
    )


def approx_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users using only ``daily_user_sketches``."""
    age = F.col("age")
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < window_days, F.col("sketch")))
        ).alias(f"{name}_estimate")
        for name, window_days in ACTIVE_USER_WINDOWS.items()
    )
    ages = F.sequence(F.lit(0), F.lit(max(ACTIVE_USER_WINDOWS.values()) - 1))
    return (
        sketches.withColumn("age", F.explode(ages))
        .groupBy(F.date_add("activity_date", age).alias("activity_date"))
        .agg(F.bool_or(age == 0).alias("has_activity"), *estimates)
        .filter("has_activity")
        .drop("has_activity")
    )


def monthly_user_sketches(events: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` per ``month``, which unlike HyperLogLog supports intersection."""
    return (
        events.filter(is_event(*ACTIVITY_EVENTS))
        .groupBy(MONTHLY.start_of(event_date()).alias("month"))
        .agg(F.theta_sketch_agg("user_id", _THETA_BITS).alias("sketch"))
    )


def approx_monthly_retention(sketches: DataFrame) -> DataFrame:
    """Estimate each month's users retained in each later month, from ``monthly_user_sketches``."""
    base_month = F.col("base_month")
    months_left = MONTHLY.between(F.col("month"), sketches.agg(F.max("month")).scalar())
    base_sketches = sketches.select(
        F.col("month").alias("base_month"),
        F.col("sketch").alias("base_sketch"),
        F.theta_sketch_estimate("sketch").alias("base_estimate"),
        months_left.alias("months_left"),
    )
    intersection_estimate = F.theta_sketch_estimate(
        F.theta_intersection("base_sketch", "sketch")
    )
    return (
        base_sketches.filter(F.col("months_left") > 0)
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), "months_left")))
        .withColumn("month", MONTHLY.plus(base_month, F.col("ahead")))
        .join(sketches, "month")
        .select(
            base_month,
            F.col("month").alias("later_month"),
            "base_estimate",
            F.least(intersection_estimate, "base_estimate").alias("retained_estimate"),
        )
    )


def approx_funnel_by_country(
    events: DataFrame, funnel: Funnel = SUBSCRIPTION_FUNNEL
) -> DataFrame:
    """Count events and estimate users per country and step, shuffling sketches instead of IDs."""
    return (
        events.filter(is_event(*funnel.events))
        .groupBy("country", F.col("event_name").alias("step"))
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", _HLL_BITS)).alias(
                "users_estimate"
            ),
        )
    )


def approx_step_quantiles(
    milestones: DataFrame, funnel: Funnel = SUBSCRIPTION_FUNNEL
) -> DataFrame:
    """Estimate the p50, p90 and p99 time to reach each step, in hours."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "micros", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    hours = (
        (estimates[i] / MICROS_PER_HOUR).alias(f"p{p}_hours")
        for i, p in enumerate(percentiles)
    )
    durations = duration_rows(milestones, funnel)
    return durations.groupBy("to_step").agg(F.count("*").alias("users"), *hours)


def approx_heavy_users(raw: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: all users with at least ``min_share`` of rows, and none below half that.

    Builds frequent-item sketches in a single pass. Their error is bounded regardless of row order,
    and they are sized to keep it below ``min_share / 4``. The filter threshold is midway between
    ``min_share / 2`` and ``min_share``.
    """
    max_items_tracked = F.lit(math.ceil(16 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("user_id"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    return (
        raw.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("total"))
        # Without a grouping key, an empty partition would try to emit an untyped sketch and fail.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(
            "total",
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        )
        .filter(F.col("count") >= F.col("total") * (0.75 * min_share))
        .select(F.col("item").alias("user_id"), F.col("count").alias("events_estimate"))
    )


def sample_users(events: DataFrame, modulus: int = 10, seed: int = 0) -> DataFrame:
    """Return all events for about ``1 / modulus`` of users, sampled deterministically by seed."""
    return events.filter(F.xxhash64(F.lit(seed), "user_id") % modulus == 0)


def sampled_funnel(
    events: DataFrame,
    funnel: Funnel = SUBSCRIPTION_FUNNEL,
    modulus: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Count users per step in a ``1 / modulus`` user sample and extrapolate to all users."""
    sample = sample_users(events, modulus, seed).filter(is_event(*funnel.events))
    return step_table(user_milestones(sample, funnel), funnel).select(
        "step_index",
        "step",
        F.col("users").alias("sampled_users"),
        (F.col("users") * modulus).alias("users_estimate"),
    )
