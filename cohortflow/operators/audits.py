"""Data quality audits for event tracking issues that would silently distort reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.events import event_date, is_event
from cohortflow.functions.numbers import percent
from cohortflow.functions.rows import named_struct
from cohortflow.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
)
from cohortflow.lifecycle import LATENESS_HOURS, LIFECYCLE_EVENTS, Funnel
from cohortflow.operators.cleaning import normalize_events
from cohortflow.operators.dimensions import first_last_seen_aggs
from cohortflow.operators.funnel import user_milestones
from cohortflow.operators.quantiles import quantiles_of_counts
from cohortflow.operators.series import fill_gaps
from cohortflow.operators.skew import salted_join
from cohortflow.sources.scratch import checkpoint


def rejected_event_names(
    raw: DataFrame, allowed_events: Sequence[str] = LIFECYCLE_EVENTS
) -> DataFrame:
    """Return each event name rejected by staging, with its event and user counts.

    ``lost_users`` counts the users who have no allowed events at all.
    """
    rejected_name = F.when(~is_event(*allowed_events), F.col("event_name"))
    is_allowed = F.col("event_name").isNull()
    per_user = checkpoint(
        normalize_events(raw)
        .groupBy("user_id", rejected_name.alias("event_name"))
        .agg(F.count("*").alias("event_count"), *first_last_seen_aggs())
    )
    valid_users = per_user.filter(is_allowed).select(
        "user_id", F.lit(True).alias("kept")
    )
    # Salt the join: a faulty client can send a different name every time, causing skew on user_id.
    return (
        salted_join(
            per_user.filter(~is_allowed),
            valid_users,
            ["user_id"],
            ["event_name"],
            how="left",
        )
        .groupBy("event_name")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.count("*").alias("users"),
            F.count_if(F.col("kept").isNull()).alias("lost_users"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )


def double_fired_events(events: DataFrame) -> DataFrame:
    """Find duplicate events: the same user, name and timestamp under different event ids."""
    dedup_key = ["user_id", "event_name", "event_ts_utc"]
    return (
        events.groupBy(*dedup_key)
        .agg(F.min("event_id").alias("kept_event_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .select("kept_event_id", *dedup_key, "copies")
    )


def lifecycle_order_audit(
    events: DataFrame, order: Sequence[str] = LIFECYCLE_EVENTS
) -> DataFrame:
    """Count each event's users by whether the prior step was in order, out of order or missing."""
    lifecycle = Funnel.of(*order)
    transition_counts = [
        named_struct(
            event_name=step.event,
            prior_event=prior.event,
            users=F.count(step.time),
            in_order=F.count_if(F.col(prior.time) <= F.col(step.time)),
            out_of_order=F.count_if(F.col(prior.time) > F.col(step.time)),
        )
        for prior, step in lifecycle.moves
    ]
    return (
        user_milestones(events, lifecycle)
        .agg(F.array(*transition_counts).alias("pairs"))
        .select(F.inline("pairs"))
        .withColumn(
            "prior_missing", F.col("users") - F.col("in_order") - F.col("out_of_order")
        )
    )


def daily_volume_alerts(
    events: DataFrame,
    event_names: Sequence[str] = LIFECYCLE_EVENTS,
    baseline_weeks: int = 4,
    factor: float = 2.0,
) -> DataFrame:
    """Return daily event counts, flagging those more than ``factor`` times above or below baseline.

    The baseline is the median of the same weekday over the previous ``baseline_weeks``. Dates
    without events are filled in so that outages are detected.
    """
    daily_counts = events.groupBy(event_date().alias("event_date")).agg(
        *(F.count_if(is_event(name)).alias(name) for name in event_names)
    )
    window = Window.partitionBy("event_name").orderBy("event_date")
    lags = [
        F.lag("event_count", 7 * (week + 1)).over(window)
        for week in range(baseline_weeks)
    ]
    history = F.col("history")
    volume = F.col("event_count")
    baseline = F.col("baseline")
    median = (history[(baseline_weeks - 1) // 2] + history[baseline_weeks // 2]) / 2
    alert = F.when(volume * factor < baseline, "low").when(
        volume > baseline * factor, "high"
    )
    return (
        fill_gaps(daily_counts, "event_date")
        .unpivot("event_date", list(event_names), "event_name", "event_count")
        .withColumn("history", F.sort_array(F.array(*lags)))
        # Nulls sort first, so the history is complete if its first element is not null.
        .withColumn("baseline", F.when(history[0].isNotNull(), median))
        .withColumn("alert", alert.otherwise("none"))
        .drop("history")
    )


def delivery_lateness(
    feed: DataFrame, allowed_hours: int = LATENESS_HOURS
) -> DataFrame:
    """Return daily latency percentiles and counts outside the streaming jobs' allowed lateness.

    Each delivery with an event timestamp is counted once. ``early`` deliveries were received before
    their client-side event time, and ``late`` ones more than ``allowed_hours`` after it.
    """
    delay, n = F.col("value"), F.col("n")
    delay_counts = checkpoint(
        feed.filter(F.col("event_timestamp").isNotNull())
        .select(
            "delivery_id",
            F.col("received_at").cast("date").alias("received_date"),
            micros_between("event_timestamp", "received_at").alias("value"),
        )
        .distinct()
        .groupBy("received_date", delay)
        .agg(F.count("*").alias("n"))
    )
    daily_counts = delay_counts.groupBy("received_date").agg(
        F.sum(n).alias("deliveries"),
        F.sum(F.when(delay < 0, n).otherwise(0)).alias("early"),
        F.sum(F.when(delay > allowed_hours * MICROS_PER_HOUR, n).otherwise(0)).alias(
            "late"
        ),
    )
    percentiles = {"p50_seconds": 0.5, "p99_seconds": 0.99}
    delay_quantiles = quantiles_of_counts(
        delay_counts, percentiles, by=["received_date"]
    )
    return daily_counts.join(delay_quantiles, "received_date").select(
        *daily_counts.columns,
        percent(F.col("early") + F.col("late"), "deliveries").alias("left_out_pct"),
        *(
            (F.col(name).cast("double") / MICROS_PER_SECOND).alias(name)
            for name in percentiles
        ),
    )
