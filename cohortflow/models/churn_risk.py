"""Churn risk model for recently active users."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.events import event_date, has_event, is_event
from cohortflow.lifecycle import ACTIVITY_EVENTS, CHURN_AS_OF, INACTIVE_DAYS
from cohortflow.models.logistic import Scoring, fit_logistic
from cohortflow.sources.scratch import checkpoint

SCORING_DATE = CHURN_AS_OF - timedelta(days=INACTIVE_DAYS)


def churn_prediction(
    events: DataFrame,
    scoring_date: date = SCORING_DATE,
    inactive_days: int = INACTIVE_DAYS,
    training_dates: int = 6,
) -> Scoring:
    """Score recently active users by their risk of no activity in the next ``inactive_days``.

    The model is trained on ``training_dates`` earlier snapshots, whose labels were all known by
    ``scoring_date``. The baseline ranks users by their days inactive.
    """
    dates = [
        scoring_date - timedelta(days=inactive_days * n)
        for n in range(training_dates + 1)
    ]
    snapshots = checkpoint(_build_snapshots(events, dates, inactive_days))
    features = {
        "idle": F.col("days_inactive") / inactive_days,
        "log_idle": F.log1p("days_inactive"),
        "log_recent_days": F.log("recent_days"),
        "log_earlier_days": F.log1p("earlier_days"),
        "subscriber": F.col("subscriber"),
        "cancelled": F.col("cancelled"),
    }
    is_scoring_date = F.col("snapshot") == scoring_date
    model = fit_logistic(snapshots.filter(~is_scoring_date), features, F.col("churned"))
    scores = snapshots.filter(is_scoring_date).select(
        "user_id", "days_inactive", "churned", model.probability().alias("churn_score")
    )
    return Scoring.evaluate(scores, model, "churned", "churn_score", "days_inactive")


def _build_snapshots(
    events: DataFrame, dates: Sequence[date], window: int
) -> DataFrame:
    """Build features and churn labels per date for users active in the trailing ``window`` days."""
    days_ago = F.col("days_ago")
    is_active = F.col("active")

    def days_since(flag: str) -> Column:
        return F.min(F.when(F.col(flag) & (days_ago >= 0), days_ago))

    since_subscribe = days_since("subscribed")
    since_cancel = days_since("cancelled")
    return (
        events.filter(is_event("cancel", *ACTIVITY_EVENTS))
        .groupBy("user_id", event_date().alias("day"))
        .agg(
            has_event(*ACTIVITY_EVENTS).alias("active"),
            has_event("subscribe").alias("subscribed"),
            has_event("cancel").alias("cancelled"),
        )
        # Repartition by user before the explode to avoid shuffling the per-snapshot copies.
        .repartition("user_id")
        .withColumn("snapshot", F.explode(F.lit(list(dates))))
        .withColumn("days_ago", F.datediff("snapshot", "day"))
        .filter(days_ago >= -window)
        .groupBy("user_id", "snapshot")
        .agg(
            days_since("active").alias("days_inactive"),
            F.count_if(is_active & days_ago.between(0, window - 1)).alias(
                "recent_days"
            ),
            F.count_if(is_active & days_ago.between(window, 3 * window - 1)).alias(
                "earlier_days"
            ),
            since_subscribe.isNotNull().alias("subscriber"),
            F.coalesce(since_cancel <= since_subscribe, since_cancel.isNotNull()).alias(
                "cancelled"
            ),
            (F.count_if(is_active & (days_ago < 0)) == 0).cast("int").alias("churned"),
        )
        .filter(F.col("recent_days") > 0)
    )
