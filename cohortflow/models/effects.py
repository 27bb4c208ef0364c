"""Estimated effects of early onboarding steps on conversion and retention."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.events import platform
from cohortflow.functions.rows import explode_records, named_struct
from cohortflow.lifecycle import CHURN_AS_OF, CONVERSION_DAYS
from cohortflow.models.logistic import fit_logistic
from cohortflow.models.signups import undecided_signups
from cohortflow.operators.skew import lookup_join
from cohortflow.sources.scratch import checkpoint

_Z_95 = 1.96


def onboarding_step_effects(events: DataFrame, as_of: date = CHURN_AS_OF) -> DataFrame:
    """Estimate the effect of first-day verification or trial start on conversion and retention.

    Users who take a step differ from those who do not, so each user is weighted by their modelled
    probability of being in the other group (propensity score overlap weighting). This balances the
    groups on the covariates: platform, country, signup date and time, earlier landings and, for the
    trial, verification. ``effect_pp`` is the weighted difference in percentage points, with its 95%
    confidence interval, and ``raw_difference_pp`` is the unweighted difference. Unobserved
    confounders, such as intent, can still bias the estimate; only an experiment can rule that out.

    Users are included if they had not subscribed by the end of their first day, so that steps
    precede outcomes, and if their 30-day window is complete by ``as_of``.
    """
    signup_date = F.col("signup_time").cast("date")
    last_signup = as_of - timedelta(days=CONVERSION_DAYS)
    users = checkpoint(undecided_signups(events).filter(signup_date <= last_signup))
    base_covariates = {
        "mobile": platform() == "mobile",
        "other_platform": platform() == "other",
        "years_ago": F.floor(F.datediff(F.lit(as_of), signup_date) / 30) / 12,
        "weekend": F.weekday(signup_date) >= 5,
        "night": F.hour("signup_time") < 6,
        "landed_first": F.col("earlier_landings") > 0,
        "landed_repeatedly": F.col("earlier_landings") > 1,
    }
    verified = F.col("verify_email") > 0
    in_trial = F.col("start_trial") > 0
    steps = {
        "quick_verification": (verified, base_covariates),
        "early_trial": (in_trial, base_covariates | {"verified": verified}),
    }

    # Target-encode every country, however small, as its log odds of taking the step.
    log_odds = (
        _log_odds(treated).alias(f"{step}_odds") for step, (treated, _) in steps.items()
    )
    countries = checkpoint(users.groupBy("country").agg(*log_odds))
    users = lookup_join(users, countries, ["country"], ["user_id"], "left")

    exposures = []
    for step, (treated, covariates) in steps.items():
        country = {"country": F.zeroifnull(f"{step}_odds")}
        propensity = fit_logistic(users, covariates | country, treated).probability()
        exposures.append(
            named_struct(
                step=step, took=treated, weight=F.abs(treated.cast("int") - propensity)
            )
        )
    outcomes = [
        named_struct(outcome=name, hit=F.col(name))
        for name in ("converted", "retained")
    ]
    observations = users.select("*", explode_records(exposures)).select(
        "*", explode_records(outcomes)
    )
    return _weighted_differences(observations)


def _log_odds(condition: Column) -> Column:
    """Aggregate the log odds of ``condition``, adding 0.5 to each count to keep it finite."""
    return F.log((F.count_if(condition) + 0.5) / (F.count_if(~condition) + 0.5))


def _weighted_differences(observations: DataFrame) -> DataFrame:
    weight = F.col("weight")
    success = F.col("hit").cast("int")
    rate = F.try_divide(F.sum(weight * success), F.sum(weight))
    squared_errors = (
        F.sum(weight**2 * success) * (1 - 2 * rate) + F.sum(weight**2) * rate**2
    )
    summary = named_struct(
        users=F.count("*"),
        raw_rate=F.avg(success),
        rate=rate,
        variance=F.try_divide(F.abs(squared_errors), F.sum(weight) ** 2),
    )
    effect = F.col("with.rate") - F.col("without.rate")
    margin = _Z_95 * F.sqrt(F.col("with.variance") + F.col("without.variance"))
    return (
        observations.groupBy("step", "outcome", "took")
        .agg(summary.alias("group"))
        .groupBy("step", "outcome")
        .agg(
            F.max(F.when(F.col("took"), F.col("group"))).alias("with"),
            F.max(F.when(~F.col("took"), F.col("group"))).alias("without"),
        )
        .select(
            "step",
            "outcome",
            F.coalesce("with.users", F.lit(0)).alias("users_with_step"),
            F.coalesce("without.users", F.lit(0)).alias("users_without_step"),
            _to_percentage_points(
                F.col("with.raw_rate") - F.col("without.raw_rate")
            ).alias("raw_difference_pp"),
            _to_percentage_points(F.col("with.rate")).alias("adjusted_with_pct"),
            _to_percentage_points(F.col("without.rate")).alias("adjusted_without_pct"),
            _to_percentage_points(effect).alias("effect_pp"),
            _to_percentage_points(effect - margin).alias("effect_low_pp"),
            _to_percentage_points(effect + margin).alias("effect_high_pp"),
        )
        .orderBy("step", "outcome")
    )


def _to_percentage_points(fraction: Column) -> Column:
    return F.round(fraction * 100, 2)
