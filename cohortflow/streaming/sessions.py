"""Streaming sessionization of user events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.events import EVENT_ORDER, is_event
from cohortflow.functions.numbers import integer_divide
from cohortflow.functions.times import (
    MICROS_PER_MINUTE,
    epoch_micros,
    floor_time,
    from_instant,
    add_micros,
    micros_between,
    time_literal,
    to_instant,
)
from cohortflow.lifecycle import LATENESS_HOURS, LIFECYCLE_EVENTS, SESSION_GAP_MINUTES
from cohortflow.operators.cleaning import normalize_events, stage_events
from cohortflow.operators.skew import lookup_join
from cohortflow.schemas import DELIVERY_ORDER
from cohortflow.sources.scratch import checkpoint
from cohortflow.sources.tables import Table
from cohortflow.streaming.deliveries import is_timely
from cohortflow.streaming.order import OrderedJob

_EVENT_SCHEMA = "user_id bigint, event_id bigint, event_ts_utc timestamp_ntz"
_SESSION_SCHEMA = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint"


class LiveSessions(OrderedJob):
    """Build event-time sessions, merging two sessions when a late event bridges their gap.

    Spark's session window stores only the bounds of each open session. A shared account's session
    may never end, so collecting its event IDs would grow the state without limit. They are instead
    appended to a table and counted in parallel. Each micro-batch updates the open sessions table
    and moves sessions closed by the watermark, with their counts, to the closed sessions table.
    """

    def __init__(
        self, spark: SparkSession, target: str, gap_minutes: int = SESSION_GAP_MINUTES
    ):
        super().__init__(spark, target)
        self.gap = gap_minutes * MICROS_PER_MINUTE
        self.events = Table(spark, f"{target}/session_events", _EVENT_SCHEMA)
        self.closed = Table(spark, f"{target}/closed_sessions", _SESSION_SCHEMA)
        self.open = Table(spark, f"{target}/open_sessions", _SESSION_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union all deliveries (``event_id`` is null if ineligible) with newly closed sessions."""
        is_eligible = (
            is_event(*LIFECYCLE_EVENTS) & is_timely() & F.col("event_id").isNotNull()
        )
        deliveries = normalize_events(stream).select(
            "user_id",
            "event_ts_utc",
            F.when(is_eligible, F.col("event_id")).alias("event_id"),
            *DELIVERY_ORDER,
        )
        events = stage_events(stream).filter(is_eligible)
        event_times = events.select(
            "user_id", to_instant("event_ts_utc").alias("instant")
        )
        # The extra second keeps events that arrive exactly at the allowed lateness.
        closed_sessions = self._bounds(
            event_times.withWatermark("instant", f"{LATENESS_HOURS} hours 1 second")
        )
        return deliveries.unionByName(closed_sessions, allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        new_events = batch.filter(F.col("event_id").isNotNull() & ~self.is_overtaken())
        self.events.append(new_events.select("user_id", *EVENT_ORDER).distinct(), label)

        # Sessions close in end-time order, and only once no on-time event can be added to them,
        # so an earlier batch has already stored each one with its final count.
        stored_sessions = self.open.read()
        closed_until = batch.agg(F.max("session_end")).first()[0]
        has_ended = F.col("session_end") <= time_literal(closed_until)
        is_closed = has_ended if closed_until else F.lit(False)
        self.closed.append(stored_sessions.filter(is_closed), label)

        sessions = checkpoint(
            self._open_sessions(stored_sessions.filter(~is_closed), new_events)
        )
        self.open.replace(self._with_event_counts(sessions), label)
        if self.events.is_fragmented():
            self.events.replace(self._open_events())

    def result(self) -> DataFrame:
        """Return all closed sessions, plus the open sessions as of the last batch."""
        return self.closed.read().unionByName(self.open.read())

    def _plan(self, stream: DataFrame) -> DataFrame:
        # The batch already contains every delivery, so receipts need no separate inbox scan.
        return self.prepare(stream)

    def _apply(self, batch: DataFrame, label: str) -> None:
        deliveries = batch.filter(F.col("session_end").isNull())
        receipts = deliveries.select(F.struct(*DELIVERY_ORDER).alias("receipt"))
        super()._apply(batch.unionByName(receipts, allowMissingColumns=True), label)

    def _open_sessions(
        self, existing_sessions: DataFrame, new_events: DataFrame
    ) -> DataFrame:
        """Merge ``new_events`` into ``existing_sessions`` and return the updated bounds."""
        event_time = F.col("event_ts_utc")
        # Only the first and last event in each gap-sized time bucket affect the bounds.
        new_times = (
            new_events.groupBy("user_id", floor_time(event_time, self.gap))
            .agg(
                F.array(
                    to_instant(F.min(event_time)), to_instant(F.max(event_time))
                ).alias("ends")
            )
            .select("user_id", F.explode("ends").alias("instant"))
        )
        # Represent each existing session by synthetic timestamps one gap apart, from start to end.
        start = epoch_micros("session_start")
        end = epoch_micros("session_end")
        synthetic_micros = F.array_union(
            F.sequence(start, end, F.lit(self.gap)), F.array(end)
        )
        existing_times = existing_sessions.select(
            "user_id", F.explode(synthetic_micros).alias("micros")
        ).select("user_id", F.timestamp_micros("micros").alias("instant"))
        return self._bounds(new_times.unionByName(existing_times))

    def _bounds(self, event_times: DataFrame) -> DataFrame:
        """Sessionize each user's ``instant`` values and return the session start and end times."""
        window = F.session_window("instant", f"{self.gap} microseconds")
        return (
            event_times.groupBy("user_id", window)
            .count()
            .select(
                "user_id",
                from_instant("session_window.start").alias("session_start"),
                add_micros(from_instant("session_window.end"), -self.gap).alias(
                    "session_end"
                ),
            )
        )

    def _open_events(self) -> DataFrame:
        earliest_starts = (
            self.open.read()
            .groupBy("user_id")
            .agg(F.min("session_start").alias("since"))
        )
        events = lookup_join(
            self.events.read(), checkpoint(earliest_starts), ["user_id"], EVENT_ORDER
        )
        return events.filter(F.col("event_ts_utc") >= F.col("since")).drop("since")

    def _with_event_counts(self, sessions: DataFrame) -> DataFrame:
        time_range = sessions.agg(F.min("session_start"), F.max("session_end")).first()
        # Batches are written in time order, so this filter prunes all older files.
        events = self.events.read().filter(
            F.col("event_ts_utc").between(*map(time_literal, time_range))
        )

        # A user's sessions never share a gap-sized time bucket, which allows an equi-join.
        first_bucket = floor_time("session_start", self.gap)
        max_offset = integer_divide(
            micros_between(first_bucket, "session_end"), self.gap
        )
        session_buckets = sessions.withColumn(
            "n", F.explode(F.sequence(F.lit(0), max_offset))
        ).withColumn("slot", add_micros(first_bucket, F.col("n") * self.gap))
        bucketed_events = events.withColumn(
            "slot", floor_time("event_ts_utc", self.gap)
        )
        return (
            lookup_join(
                bucketed_events,
                session_buckets,
                ["user_id", "slot"],
                spread_by=EVENT_ORDER,
            )
            .groupBy(*sessions.columns)
            .agg(F.count_distinct("event_id").alias("event_count"))
        )
