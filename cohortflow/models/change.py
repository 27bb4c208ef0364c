"""Segment contribution analysis for changes in conversion rate."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import combinations
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.numbers import percent
from cohortflow.lifecycle import CHURN_AS_OF, CONVERSION_DAYS
from cohortflow.models.signups import signup_profiles
from cohortflow.sources.scratch import checkpoint

_COUNT_COLUMNS = ("users_before", "converted_before", "users_after", "converted_after")
_SIGNIFICANCE_LEVEL = 0.05


def explain_conversion_change(
    events: DataFrame,
    as_of: date = CHURN_AS_OF,
    period_days: int = 90,
    max_conditions: int = 3,
    limit: int = 20,
) -> DataFrame:
    """Return the segments that best explain the change in 30-day conversion between two periods.

    Compares the last two periods of ``period_days`` whose signups have a complete 30-day window by
    ``as_of``. Every combination of up to ``max_conditions`` attributes is evaluated. A segment's
    ``contribution_pp`` is its part of ``overall_change_pp``, split into ``rate_effect_pp`` (change
    in conversion rate) and ``mix_effect_pp`` (change in share of signups). Across the values of any
    one attribute, contributions sum to the overall change.

    Segments are ranked by ``z_score``, their contribution in the direction of the change divided by
    its standard error, so size alone does not raise the rank. A segment that scores no higher than
    a broader segment containing it is pruned, so a uniform change is attributed to ``all signups``.
    Testing many segments produces false positives; ``significant`` flags those that pass a
    Bonferroni correction.
    """
    cells = checkpoint(_finest_segments(events, as_of, period_days))
    attributes = [name for name in cells.columns if name not in _COUNT_COLUMNS]
    totals = cells.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS)).first()
    overall = {name: F.lit(totals[name]).cast("double") for name in _COUNT_COLUMNS}

    grouping_sets = [
        list(c) for n in range(max_conditions + 1) for c in combinations(attributes, n)
    ]
    conditions = F.array_compact(
        F.array(*(F.concat(F.lit(f"{a}="), a) for a in attributes))
    )
    segments = checkpoint(
        cells.groupingSets(grouping_sets, *attributes)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .select(conditions.alias("conditions"), *_COUNT_COLUMNS)
        .withColumns(_contribution(overall))
    )
    # The direction of the change comes from the same data, so the test is two-sided.
    critical_z = NormalDist().inv_cdf(
        1 - _SIGNIFICANCE_LEVEL / 2 / max(segments.count(), 1)
    )
    rank_order = [F.desc("z_score"), F.col("segment")]
    effects = ("rate_effect", "mix_effect", "contribution", "overall_change")
    return (
        _prune_redundant_segments(segments.filter(F.col("z_score") > 0))
        .withColumn("segment", F.array_join("conditions", " & "))
        .replace("", "all signups", "segment")
        .orderBy(*rank_order)
        .limit(limit)
        .select(
            F.row_number().over(Window.orderBy(*rank_order)).alias("segment_rank"),
            "segment",
            "users_before",
            "users_after",
            percent("converted_before", "users_before").alias("pct_before"),
            percent("converted_after", "users_after").alias("pct_after"),
            *(F.round(F.col(name) * 100, 3).alias(f"{name}_pp") for name in effects),
            F.round("z_score", 2).alias("z_score"),
            (F.col("z_score") > critical_z).alias("significant"),
        )
    )


def _finest_segments(events: DataFrame, as_of: date, period_days: int) -> DataFrame:
    """Count signups and conversions in both periods, grouped by all attributes."""
    last_signup = F.lit(as_of - timedelta(days=CONVERSION_DAYS))
    days_ago = F.datediff(last_signup, F.col("signup_time").cast("date"))
    is_after = days_ago < period_days
    converted = F.col("converted")
    first_day_flags = (
        F.when(F.col(name) > 0, "yes").otherwise("no").alias(f"first_day_{name}")
        for name in ("verify_email", "start_trial", "feature_use")
    )
    plan = F.coalesce("plan_type", F.lit("")).alias("plan_type")
    conditions = (~is_after, ~is_after & converted, is_after, is_after & converted)
    return (
        signup_profiles(events)
        .filter(days_ago.between(0, 2 * period_days - 1))
        .groupBy("country", "device_type", plan, *first_day_flags)
        .agg(
            *(
                F.count_if(cond).alias(name)
                for name, cond in zip(_COUNT_COLUMNS, conditions, strict=True)
            )
        )
    )


def _contribution(overall: dict[str, Column]) -> dict[str, Column]:
    """Compute a segment's contribution: the change in its excess conversions over the mean rate."""
    periods = ("before", "after")
    rate = {
        p: F.try_divide(overall[f"converted_{p}"], overall[f"users_{p}"])
        for p in periods
    }
    mean_rate = (rate["before"] + rate["after"]) / 2
    change = rate["after"] - rate["before"]

    share = {}
    segment_rate = {}
    excess = {}
    variance = {}
    for p in periods:
        users = F.col(f"users_{p}")
        converted = F.col(f"converted_{p}")
        total_users = overall[f"users_{p}"]
        sum_squares = (
            converted * (1 - mean_rate) ** 2 + (users - converted) * mean_rate**2
        )
        share[p] = F.try_divide(users, total_users)
        segment_rate[p] = F.try_divide(converted, users)
        excess[p] = F.try_divide(converted - users * mean_rate, total_users)
        variance[p] = F.try_divide(sum_squares, total_users**2)

    contribution = excess["after"] - excess["before"]
    rate_change = F.coalesce(segment_rate["after"] - segment_rate["before"], F.lit(0.0))
    rate_effect = rate_change * (share["before"] + share["after"]) / 2
    aligned_effect = F.when(change < 0, -contribution).otherwise(contribution)
    return {
        "rate_effect": rate_effect,
        "mix_effect": contribution - rate_effect,
        "contribution": contribution,
        "overall_change": change,
        "z_score": F.try_divide(
            aligned_effect, F.sqrt(variance["before"] + variance["after"])
        ),
    }


def _prune_redundant_segments(segments: DataFrame) -> DataFrame:
    """Drop segments that score no higher than a segment with a subset of their conditions."""
    # Every bitmask except all ones selects a proper subset.
    bitmasks = F.sequence(F.lit(0), F.expr("shiftleft(1, size(conditions)) - 2"))
    subset = F.filter("conditions", lambda _, i: F.getbit("pattern", i) == 1)
    ancestors = segments.select("conditions", "z_score").toDF("subset", "to_beat")
    redundant = (
        segments.filter(F.size("conditions") > 0)
        .withColumn("pattern", F.explode(bitmasks))
        .withColumn("subset", subset)
        .join(ancestors, "subset")
        .filter(F.col("z_score") <= F.col("to_beat"))
    )
    return segments.join(redundant.select("conditions"), "conditions", "left_anti")
