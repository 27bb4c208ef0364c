"""Streaming counts of events, funnel steps and retained users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.events import event_date
from cohortflow.functions.rows import explode_records, named_struct
from cohortflow.functions.times import (
    MICROS_PER_HOUR,
    floor_time,
    from_instant,
    to_instant,
)
from cohortflow.lifecycle import (
    ACTIVITY_EVENTS,
    LATENESS_HOURS,
    RETENTION_DAYS,
    SUBSCRIPTION_FUNNEL,
    Funnel,
)
from cohortflow.operators.cleaning import stage_events
from cohortflow.operators.retention import (
    activity_offsets,
    daily_activity,
    signup_cohort,
)
from cohortflow.operators.series import running_total
from cohortflow.operators.skew import broadcast_if_small
from cohortflow.sources.tables import RollupTable, Table
from cohortflow.streaming.deliveries import deduplicate_stream, is_timely
from cohortflow.streaming.job import StreamJob
from cohortflow.streaming.order import OrderedJob


class HourlyEvents(OrderedJob):
    """Maintains exact distinct event and user counts per hour and event name.

    Events may arrive up to a day late. The state store keeps one entry per ID for each open hour,
    and each batch adds only new IDs to the stored counts.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.counts = RollupTable(
            spark,
            f"{target}/hourly_events",
            key=["hour_start", "event_name"],
            merge={"event_count": "sum", "users": "sum"},
            schema="hour_start timestamp_ntz, event_name string, event_count bigint, users bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        hour = to_instant(floor_time("event_ts_utc", MICROS_PER_HOUR))
        id_records = [
            named_struct(is_user=False, id=F.col("event_id")),
            named_struct(is_user=True, id=F.col("user_id")),
        ]
        hourly_ids = (
            stage_events(stream)
            .filter(is_timely() & F.col("event_id").isNotNull())
            .select(hour.alias("hour"), "event_name", explode_records(id_records))
            # Keep each hour's state until the end of that hour exceeds the allowed lateness.
            .withWatermark("hour", f"{LATENESS_HOURS + 1} hours")
        )
        return deduplicate_stream(hourly_ids, hourly_ids.columns)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        increments = batch.groupBy(
            from_instant("hour").alias("hour_start"), "event_name"
        ).agg(
            F.count_if(~F.col("is_user")).alias("event_count"),
            F.count_if("is_user").alias("users"),
        )
        self.counts.upsert(increments, label)

    def result(self) -> DataFrame:
        return self.counts.read()


class FunnelCounts(StreamJob):
    """Counts users by the date they first reached each funnel step, correcting for late events.

    The state holds the earliest date per user and step. When that date changes, the ``moves``
    changelog provides the previously counted date, so the counts can be adjusted incrementally.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, target: str, funnel: Funnel = SUBSCRIPTION_FUNNEL
    ):
        super().__init__(spark, target)
        self.funnel = funnel
        self.moves = Table(
            spark,
            f"{target}/funnel_moves",
            "user_id bigint, step string, counted_on date, due_on date",
        )
        self.counts = Table(
            spark,
            f"{target}/funnel_counts",
            "step string, event_date date, new_users bigint, total_users bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stage_events(stream, self.funnel.events)
            .groupBy("user_id", F.col("event_name").alias("step"))
            .agg(F.min(event_date()).alias("due_on"))
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        key_cols = ["user_id", "step"]
        prior_dates = (
            self.moves.read()
            .join(broadcast_if_small(batch.select(*key_cols)), key_cols, "left_semi")
            .groupBy(*key_cols)
            .agg(F.min("due_on").alias("counted_on"))
        )
        # Derive the deltas from the committed changes so a replayed batch gives the same result.
        changes = self.moves.append(
            batch.join(prior_dates, key_cols, "left").filter(
                "counted_on IS DISTINCT FROM due_on"
            ),
            label,
        )
        deltas = [
            named_struct(event_date=F.col("counted_on"), new_users=-1),
            named_struct(event_date=F.col("due_on"), new_users=1),
        ]
        counts = (
            self.counts.read()
            .drop("total_users")
            .unionByName(changes.select("step", explode_records(deltas)).dropna())
            .groupBy("step", "event_date")
            .agg(F.sum("new_users").alias("new_users"))
            .filter(F.col("new_users") > 0)
            .withColumn(
                "total_users", running_total("new_users", "event_date", by=["step"])
            )
        )
        self.counts.replace(counts, label)

    def result(self) -> DataFrame:
        return self.counts.read()


class CohortRetention(StreamJob):
    """Maintains daily activity and day-N retention counts per cohort, with no lateness limit.

    Cohort membership is fixed by ``seed``; all other users are ignored.
    """

    stateful = False

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        days: Sequence[int] = (0, *RETENTION_DAYS),
    ) -> None:
        super().__init__(spark, target)
        self.days = list(days)
        self.cohort = Table(spark, f"{target}/signup_cohort")
        self.activity = Table(spark, f"{target}/daily_activity")
        self.counts = RollupTable(
            spark,
            f"{target}/cohort_retention",
            key=["signup_date", "day_number"],
            merge={"stored_users": "sum", "current_users": "sum"},
        )

    def seed(self, events: DataFrame) -> None:
        """Initialize the tables from cleaned historical events. Does nothing if already seeded."""
        if self.counts.exists():
            return
        cohort = self.cohort.replace(signup_cohort(events))
        # Sort by date so batches can use Parquet statistics to skip dates they do not need.
        sorted_activity = daily_activity(events).sortWithinPartitions("activity_date")
        activity = self.activity.replace(sorted_activity)
        zero_counts = (
            cohort.select("signup_date")
            .distinct()
            .select("*", F.explode(F.lit(self.days)).alias("day_number"), *_users(0, 0))
        )
        self.counts.upsert(zero_counts.unionByName(self._count(activity, F.count("*"))))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stage_events(stream, ACTIVITY_EVENTS).select(
            "user_id", "event_name", "event_ts_utc"
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        active_days = daily_activity(batch).persist()
        try:
            new_activity = self.activity.append(self._unseen(active_days), label)
        finally:
            active_days.unpersist()
        # Count the committed rows so a replayed batch gives the same increments.
        self.counts.upsert(
            self._count(broadcast_if_small(new_activity), stored_users=0), label
        )

    def result(self) -> DataFrame:
        """Return active user counts per cohort and day, for history alone and with the stream."""
        return self.counts.read()

    def _unseen(self, active_days: DataFrame) -> DataFrame:
        """Return cohort activity not yet stored. Small batches are broadcast to avoid a shuffle."""
        key_cols = ["user_id", "activity_date"]
        dates = [
            day for (day,) in active_days.select("activity_date").distinct().collect()
        ]
        incoming = broadcast_if_small(active_days)
        existing = self.activity.read().filter(F.col("activity_date").isin(dates))
        cohort_activity = self.cohort.read().join(incoming, "user_id").select(*key_cols)
        return cohort_activity.join(
            existing.join(incoming, key_cols, "left_semi"), key_cols, "left_anti"
        )

    def _count(self, activity: DataFrame, stored_users: Column | int) -> DataFrame:
        return (
            activity_offsets(self.cohort.read(), activity)
            .filter(F.col("day_number").isin(self.days))
            .groupBy("signup_date", "day_number")
            .agg(*_users(stored_users, F.count("*")))
        )


def _users(stored_users: Column | int, current_users: Column | int) -> list[Column]:
    return [
        F.lit(stored_users).cast("bigint").alias("stored_users"),
        F.lit(current_users).cast("bigint").alias("current_users"),
    ]
