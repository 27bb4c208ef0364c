"""A forecast of each country's daily active users."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.events import event_date, is_event
from cohortflow.lifecycle import ACTIVITY_EVENTS
from cohortflow.sources.scratch import checkpoint

LAST_KNOWN_DATE = date(2024, 10, 31)

_BASELINE_WEEKS = 4
# Half-lives, in days, of the exponential decay weights: one for a country's level, and one for the
# trend and weekly seasonality, which change more slowly.
_LEVEL_HALF_LIFE = 14
_SHAPE_HALF_LIFE = 28
# Trend damping factor: each forecast day retains this fraction of the previous day's growth.
_DAMPING = 0.97
# Prior strength: at this many user-days, country and global seasonality have equal weight.
_PATTERN_PRIOR = 300
# Days with a log-scale residual above this threshold (outages, spikes) are downweighted.
_TYPICAL_ERROR = 0.1


def active_users_forecast(
    events: DataFrame, last_known: date = LAST_KNOWN_DATE, horizon_days: int = 30
) -> DataFrame:
    """Return actual, baseline and forecast active users per country and day after ``last_known``.

    Small countries are too noisy to model individually, so trend and weekly seasonality are fitted
    on the global totals. That curve is scaled to each country's recent level and multiplied by
    country weekday factors, which are shrunk towards the global pattern. The fit uses the full
    history with exponentially decaying weights. The baseline is the mean of the same weekday over
    the last four weeks. Events after ``last_known`` are only used for ``actual_users``.
    """
    day, users = F.col("day"), F.col("users")
    daily = checkpoint(
        # Day 0 is the last known date.
        events.withColumn("day", F.datediff(event_date(), F.lit(last_known)))
        .filter(is_event(*ACTIVITY_EVENTS) & (day <= horizon_days))
        .groupBy("country", day)
        .agg(F.count_distinct("user_id").alias("users"))
    )
    totals = dict(daily.filter(day <= 0).groupBy(day).sum("users").collect())
    days = np.arange(min(totals, default=0), horizon_days + 1)
    past_days = days[days <= 0]
    curve = _fit_global_curve(totals, days)
    past_curve = curve[days <= 0]
    future_curve = curve[days > 0]
    weighted_curve_sum = float(past_curve @ 2.0 ** (past_days / _LEVEL_HALF_LIFE))
    by_weekday = np.bincount(
        past_days % 7, past_curve * 2.0 ** (past_days / _SHAPE_HALF_LIFE), 7
    )
    weekday_shares = by_weekday / by_weekday.sum()

    weekday = F.pmod(day, F.lit(7))
    weighted_users = users * 2.0 ** (day / _SHAPE_HALF_LIFE)
    expected = F.col("user_days") * _element(weekday_shares, weekday)
    adjustment = (F.get("by_weekday", weekday) + _PATTERN_PRIOR) / (
        expected + _PATTERN_PRIOR
    )
    forecast = F.col("level") * _element(future_curve, day - 1) * adjustment
    return (
        daily.filter(day <= 0)
        .groupBy("country")
        .agg(
            (F.sum(users * 2.0 ** (day / _LEVEL_HALF_LIFE)) / weighted_curve_sum).alias(
                "level"
            ),
            F.sum(weighted_users).alias("user_days"),
            _weekday_sums(weighted_users).alias("by_weekday"),
            _weekday_sums(F.when(day > -7 * _BASELINE_WEEKS, users)).alias(
                "recent_by_weekday"
            ),
        )
        .withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
        .join(daily.filter(day > 0), ["country", "day"], "left")
        .select(
            "country",
            F.date_add(F.lit(last_known), day).alias("forecast_date"),
            F.coalesce(users, F.lit(0)).alias("actual_users"),
            (F.get("recent_by_weekday", weekday) / _BASELINE_WEEKS).alias(
                "baseline_users"
            ),
            forecast.alias("forecast_users"),
        )
    )


def _fit_global_curve(totals: Mapping[int, int], days: np.ndarray) -> np.ndarray:
    """Fit a robust log-linear trend and weekday model to ``totals`` and evaluate it at ``days``."""
    is_observed = days <= 0
    log_totals = np.log([totals.get(day, 0) + 0.5 for day in days[is_observed]])
    damped_days = _DAMPING * (1 - _DAMPING ** days.clip(min=0)) / (1 - _DAMPING)
    quarters = np.where(is_observed, days, damped_days) / 91
    design = np.column_stack([np.ones(len(days)), quarters, np.eye(7)[days % 7]])
    # A small ridge penalty shrinks trend and weekday effects towards zero when history is short.
    penalty = np.diag([0.0] + [0.1] * 8)

    x_train = design[is_observed]
    weights = np.ones(len(log_totals))
    for _ in range(10):
        weighted_xt = (
            x_train.T * weights * 2.0 ** (days[is_observed] / _SHAPE_HALF_LIFE)
        )
        coefs = np.linalg.solve(
            weighted_xt @ x_train + penalty, weighted_xt @ log_totals
        )
        weights = _TYPICAL_ERROR / np.abs(log_totals - x_train @ coefs).clip(
            min=_TYPICAL_ERROR
        )
    # Cap historical values: a declining trend extrapolated backwards would exceed the observed peak.
    return np.exp(
        np.minimum(design @ coefs, np.where(is_observed, log_totals.max(), np.inf))
    )


def _weekday_sums(value: Column) -> Column:
    weekday = F.pmod("day", F.lit(7))
    return F.array(
        *(F.zeroifnull(F.sum(F.when(weekday == n, value))) for n in range(7))
    )


def _element(values: Sequence[float], index: Column) -> Column:
    return F.get(F.lit([float(value) for value in values]), index)
