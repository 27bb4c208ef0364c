"""Streaming alerts for expected events that do not occur.

Time advances with the maximum ``received_at`` across all deliveries. An alert is emitted only once
no on-time delivery can invalidate it, so alerts are never retracted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.events import is_event
from cohortflow.functions.rows import explode_records, named_struct
from cohortflow.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    floor_time,
    from_instant,
    add_micros,
    time_literal,
    to_instant,
)
from cohortflow.lifecycle import ACTIVITY_EVENTS, INACTIVE_DAYS, LATENESS_HOURS
from cohortflow.operators.cleaning import normalize_events
from cohortflow.operators.skew import lookup_join
from cohortflow.sources.tables import Table
from cohortflow.streaming.deliveries import is_timely
from cohortflow.streaming.order import OrderedJob


class ChurnAlerts(OrderedJob):
    """Emits an alert whenever a user has been inactive for ``inactive_days``.

    Each user's active dates are grouped into session windows with that gap duration. The watermark
    closes a window even if the user sends no more events, and the window end is the churn date.
    """

    emits_when_idle = True

    def __init__(
        self, spark: SparkSession, target: str, inactive_days: int = INACTIVE_DAYS
    ):
        super().__init__(spark, target)
        self.inactive_days = inactive_days
        self.alerts = Table(
            spark,
            f"{target}/churn_alerts",
            "user_id bigint, last_active_date date, churn_date date",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        active_at = F.when(
            is_timely() & is_event(*ACTIVITY_EVENTS), F.col("event_ts_utc")
        )
        # Also emit a heartbeat row with a null user ID, so every delivery advances the watermark.
        records = [
            named_struct(user_id=F.col("user_id"), at=active_at),
            named_struct(user_id=None, at=F.col("received_at")),
        ]
        return (
            normalize_events(stream)
            .select(explode_records(records))
            .filter(F.col("at").isNotNull())
            .select(
                "user_id", to_instant(floor_time("at", MICROS_PER_DAY)).alias("day")
            )
            # Activity at the very end of the churn date can still be delivered a day later.
            .withWatermark("day", f"{24 + LATENESS_HOURS} hours")
            .groupBy(
                "user_id", F.session_window("day", f"{24 * self.inactive_days} hours")
            )
            .count()
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        churn_date = from_instant("session_window.end").cast("date")
        alerts = batch.filter(F.col("user_id").isNotNull()).select(
            "user_id",
            F.date_sub(churn_date, self.inactive_days).alias("last_active_date"),
            churn_date.alias("churn_date"),
        )
        self.alerts.append(alerts, label)

    def result(self) -> DataFrame:
        return self.alerts.read()


class UnverifiedSignups(OrderedJob):
    """Emits a reminder for each signup that is not verified within ``within_hours``.

    A stream-stream join would pair every signup with every verification for a hot user key.
    Instead, a small state table stores pending signups and the first and last verification per user
    and time bucket of ``within_hours``. A signup is verified if the last verification in its bucket
    is at or after the signup, or the first in the next bucket is at or before its deadline.
    """

    stateful = False

    def __init__(
        self, spark: SparkSession, target: str, within_hours: int = 24
    ) -> None:
        super().__init__(spark, target)
        self.within = within_hours * MICROS_PER_HOUR
        self.pending = Table(
            spark,
            f"{target}/pending_signups",
            "kind string, user_id bigint, at timestamp_ntz, "
            "earliest timestamp_ntz, latest timestamp_ntz",
        )
        self.reminders = Table(
            spark,
            f"{target}/signup_reminders",
            "user_id bigint, signup_time timestamp_ntz, due_at timestamp_ntz",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_time = F.col("event_ts_utc")
        kind = F.when(
            is_timely() & is_event("signup", "verify_email"), F.col("event_name")
        )
        time_key = F.when(is_event("signup"), event_time).otherwise(
            floor_time(event_time, self.within)
        )
        records = [
            named_struct(
                kind=kind, user_id=F.col("user_id"), at=time_key, time=event_time
            ),
            named_struct(
                kind="clock", user_id=None, at=None, time=F.col("received_at")
            ),
        ]
        return (
            normalize_events(stream)
            .select(explode_records(records))
            .filter(F.col("kind").isNotNull())
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        expires_at = add_micros(
            "latest", self.within + LATENESS_HOURS * MICROS_PER_HOUR
        )
        previous_state = self.pending.read()
        updates = batch.withColumn("earliest", F.col("time")).withColumnRenamed(
            "time", "latest"
        )
        state = self.pending.replace(
            previous_state.unionByName(updates)
            # Evict rows that expired in earlier batches, and drop any redeliveries of them.
            .filter(expires_at >= _latest_event_time(previous_state))
            .groupBy("kind", "user_id", "at")
            .agg(F.min("earliest").alias("earliest"), F.max("latest").alias("latest")),
            label,
        )
        expired_signups = state.filter(
            (F.col("kind") == "signup") & (expires_at < _latest_event_time(state))
        )
        verifications = state.filter(F.col("kind") == "verify_email")
        self.reminders.append(self._unverified(expired_signups, verifications), label)

    def result(self) -> DataFrame:
        return self.reminders.read()

    def _unverified(self, signups: DataFrame, verifications: DataFrame) -> DataFrame:
        signup_time = F.col("signup_time")
        due_at = F.col("due_at")
        buckets = F.array(
            floor_time(signup_time, self.within), floor_time(due_at, self.within)
        )
        is_in_window = (F.col("latest") >= signup_time) & (F.col("earliest") <= due_at)
        signup_buckets = (
            signups.select("user_id", F.col("at").alias("signup_time"))
            .withColumn("due_at", add_micros(signup_time, self.within))
            .withColumn("at", F.explode(buckets))
        )
        return (
            lookup_join(
                signup_buckets,
                verifications,
                ["user_id", "at"],
                ["signup_time"],
                how="left",
            )
            .groupBy("user_id", signup_time, due_at)
            .agg(F.count_if(is_in_window).alias("verifications"))
            .filter(F.col("verifications") == 0)
            .drop("verifications")
        )


def _latest_event_time(state: DataFrame) -> Column:
    clock_row = state.filter(F.col("kind") == "clock").first()
    return time_literal(clock_row.latest if clock_row else datetime.min)
