"""Detection of shared and automated accounts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.events import event_date, is_event
from cohortflow.functions.numbers import percent
from cohortflow.functions.rows import named_struct
from cohortflow.sources.scratch import checkpoint

# Per-account metrics where high values indicate sharing and automation, respectively.
SHARING_SIGNALS = ("onboarding_events", "multi_country_days")
AUTOMATION_SIGNALS = (
    "event_count",
    "days_seen",
    "peak_daily_events",
    "sleepless_days",
    "landings",
)

_ALWAYS_ON_MIN_HOURS = 16
# Minimum factor by which a signal must grow to count as 10x rarer, even if its variance is low.
_MIN_TAIL_STEP = 3


def account_usage(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per user with all sharing and automation signals."""
    country_hash = F.xxhash64("country")
    active_hours = F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(event_ts_utc))")))
    return (
        events.groupBy("user_id", event_date())
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_event("landing_page")).alias("landings"),
            F.count_if(is_event("signup", "verify_email", "start_trial")).alias(
                "onboarding"
            ),
            (active_hours > _ALWAYS_ON_MIN_HOURS).alias("sleepless"),
            (F.min(country_hash) != F.max(country_hash)).alias("multi_country"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("event_count"),
            F.count("*").alias("days_seen"),
            F.max("events").alias("peak_daily_events"),
            F.count_if("sleepless").alias("sleepless_days"),
            F.sum("landings").alias("landings"),
            F.sum("onboarding").alias("onboarding_events"),
            F.count_if("multi_country").alias("multi_country_days"),
        )
    )


def detect_anomalous_accounts(events: DataFrame, min_score: float = 3.5) -> DataFrame:
    """Return outlier accounts with their usage signals, ordered by descending anomaly score.

    The baseline is the 90th and 99th percentile of each signal, which are robust to a few outliers.
    The log-scale gap between them corresponds to a tenfold increase in rarity. Extrapolating it
    gives ``anomaly_score``: about one normal account in ``10 ** score`` would be as extreme on the
    account's ``strongest_signal``.
    """
    usage = checkpoint(account_usage(events))
    signals = (*SHARING_SIGNALS, *AUTOMATION_SIGNALS)
    stats = usage.agg(
        F.sum("event_count").alias("all_events"),
        *(F.percentile_approx(name, [0.9, 0.99]).alias(name) for name in signals),
    ).first()
    signal_scores = {
        name: named_struct(
            score=_rarity_score(F.col(name), *(stats[name] or (0, 0))), signal=name
        )
        for name in signals
    }
    # Require both sharing signals, since a single user may travel or sign up twice.
    sharing = F.least(*(signal_scores[name] for name in SHARING_SIGNALS))
    strongest = F.greatest(
        sharing, *(signal_scores[name] for name in AUTOMATION_SIGNALS)
    )
    is_shared = sharing["score"] >= min_score
    return (
        usage.withColumn("strongest", strongest)
        .filter(F.col("strongest.score") >= min_score)
        .select(
            "user_id",
            F.when(is_shared, "shared").otherwise("automated").alias("account_type"),
            F.round("strongest.score", 2).alias("anomaly_score"),
            F.col("strongest.signal").alias("strongest_signal"),
            percent("event_count", F.lit(stats.all_events)).alias(
                "share_of_events_pct"
            ),
            *usage.columns[1:],
        )
        .orderBy(F.desc("anomaly_score"), "user_id")
    )


def _rarity_score(value: Column, p90: int, p99: int) -> Column:
    step = max(math.log1p(p99) - math.log1p(p90), math.log(_MIN_TAIL_STEP))
    return 2 + (F.log1p(value) - math.log1p(p99)) / step
