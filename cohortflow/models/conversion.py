"""Models that predict 30-day subscription conversion from a signup's first-day activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.events import platform
from cohortflow.functions.rows import named_struct
from cohortflow.models.logistic import Scoring, fit_logistic
from cohortflow.models.signups import ONBOARDING_EVENTS, undecided_signups
from cohortflow.sources.scratch import checkpoint

TRAIN_BEFORE = date(2024, 9, 1)
SCORE_FROM = date(2024, 10, 1)


def conversion_drivers(events: DataFrame) -> DataFrame:
    """Return the log-odds coefficients for mobile signup and each first-day action.

    ``users`` counts the users with the feature, or all users for the intercept. The result is empty
    unless both converted and unconverted users are present.
    """
    flags = {"mobile": platform() == "mobile"} | {
        n: F.col(n) > 0 for n in ONBOARDING_EVENTS
    }
    users = checkpoint(
        undecided_signups(events).withColumns(flags).select(*flags, "converted")
    )
    model = fit_logistic(
        users, {n: F.col(n) for n in flags}, F.col("converted"), tolerance=1e-10
    )
    terms = [
        named_struct(term="intercept", users=F.count("*"), coefficient=model.intercept)
    ]
    terms += [
        named_struct(term=name, users=F.count_if(name), coefficient=coefficient)
        for name, coefficient in model.coefficients.items()
    ]
    report = users.agg(F.array(*terms).alias("terms")).select(F.inline("terms"))
    return report if model.saw_both_outcomes else report.limit(0)


def conversion_propensity(
    events: DataFrame, train_before: date = TRAIN_BEFORE, score_from: date = SCORE_FROM
) -> Scoring:
    """Train on signups before ``train_before`` and score those on or after ``score_from``.

    The baseline ranks users by their number of first-day events.
    """
    if score_from < train_before:
        raise ValueError("the scored signups must not be among those trained on")
    signup_date = F.col("signup_time").cast("date")
    features = {
        "mobile": platform() == "mobile",
        "landed_first": F.col("earlier_landings") > 0,
        "log_events": F.log1p("first_day_events"),
        "log_feature_uses": F.log1p("feature_use"),
        **{name: F.col(name) > 0 for name in ONBOARDING_EVENTS},
    }
    users = checkpoint(
        undecided_signups(events)
        .withColumn("first_day_events", sum(map(F.col, ONBOARDING_EVENTS)))
        .drop("country", "plan_type", "retained")
    )
    model = fit_logistic(
        users.filter(signup_date < train_before), features, F.col("converted")
    )
    scores = users.filter(signup_date >= score_from).select(
        "user_id",
        "first_day_events",
        F.col("converted").cast("int").alias("converted"),
        model.probability().alias("conversion_score"),
    )
    return Scoring.evaluate(
        scores, model, "converted", "conversion_score", "first_day_events"
    )
