"""Per-user tables updated incrementally from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.events import (
    first_event_time,
    is_event,
    last_event_time,
    subscribed_within,
)
from cohortflow.functions.times import hours_between
from cohortflow.lifecycle import ACTIVITY_EVENTS, CONVERSION_DAYS, Funnel
from cohortflow.operators.cleaning import stage_events
from cohortflow.operators.dimensions import first_last_seen_aggs
from cohortflow.operators.funnel import user_milestones
from cohortflow.sources.tables import KeyedTable, RollupTable
from cohortflow.streaming.deliveries import is_timely
from cohortflow.streaming.job import StreamJob


class UserState(StreamJob):
    """Track each user's first and latest event times, however late or early the events arrive.

    Every aggregate is a min or max, so duplicates and arrival order do not affect the result.
    """

    stateful = False

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.users = RollupTable(
            spark,
            f"{target}/user_state",
            key=["user_id"],
            merge={
                "first_seen_at": "min",
                "last_seen_at": "max",
                "signup_time": "min",
                "subscribe_time": "min",
                "last_active_date": "max",
            },
        )

    def seed(self, events: DataFrame) -> None:
        """Initialize the table from cleaned historical events. No-op if it already exists."""
        if not self.users.exists():
            self.users.replace(self._summarise(events))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stage_events(stream).select("user_id", "event_name", "event_ts_utc")

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.users.upsert(self._summarise(batch), label)

    def result(self) -> DataFrame:
        return self.users.read()

    @staticmethod
    def _summarise(events: DataFrame) -> DataFrame:
        return events.groupBy("user_id").agg(
            *first_last_seen_aggs(),
            first_event_time("signup").alias("signup_time"),
            first_event_time("subscribe").alias("subscribe_time"),
            last_event_time(*ACTIVITY_EVENTS).cast("date").alias("last_active_date"),
        )


class SignupConversions(StreamJob):
    """Track users who first subscribed at most ``within_days`` after their first signup.

    The state holds two timestamps per user, whereas a stream-stream join would pair every signup
    with every subscribe event. A late-arriving signup with an earlier event time shifts the
    conversion window and can therefore retract a conversion.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, target: str, within_days: int = CONVERSION_DAYS
    ):
        super().__init__(spark, target)
        self.within_days = within_days
        self.conversions = KeyedTable(
            spark,
            f"{target}/signup_conversions",
            key=["user_id"],
            schema="user_id bigint, signup_time timestamp_ntz, subscribe_time timestamp_ntz, "
            "hours_to_subscribe double",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        funnel = Funnel.of("signup", "subscribe")
        events = stage_events(stream).filter(is_timely() & is_event(*funnel.events))
        return (
            user_milestones(events, funnel)
            .withColumn(
                "hours_to_subscribe", hours_between("signup_time", "subscribe_time")
            )
            .filter(F.col("hours_to_subscribe").isNotNull())
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.conversions.upsert(
            batch, label, delete_when=~subscribed_within(self.within_days)
        )

    def result(self) -> DataFrame:
        return self.conversions.read()
