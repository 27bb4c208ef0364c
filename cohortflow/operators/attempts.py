"""Successive conversion attempts of returning visitors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.events import has_event, is_event
from cohortflow.functions.numbers import integer_divide
from cohortflow.functions.rows import named_struct
from cohortflow.functions.times import MICROS_PER_DAY, epoch_micros, from_epoch_micros
from cohortflow.lifecycle import CONVERSION_DAYS
from cohortflow.operators.skew import lookup_join
from cohortflow.sources.scratch import checkpoint

# Maximum landings scanned per user and time bucket in one pass. Does not affect results.
LOOKAHEAD = 256


def conversion_attempts(
    events: DataFrame, within_days: int = CONVERSION_DAYS
) -> DataFrame:
    """Return one row per attempt: an inclusive window of ``within_days`` starting at a landing.

    A user's next attempt starts at their first landing after the previous attempt has ended.
    Further landings do not extend an attempt, and subscribing does not end it.
    """
    window_micros = within_days * MICROS_PER_DAY
    ts, start = F.col("at"), F.col("start")
    events_by_ts = checkpoint(
        events.filter(is_event("landing_page", "subscribe"))
        .groupBy("user_id", epoch_micros("event_ts_utc").alias("at"))
        .agg(
            F.count_if(is_event("landing_page")).alias("landings"),
            has_event("subscribe").alias("subscribed"),
        )
    )
    starts = _attempt_starts(
        events_by_ts.filter(F.col("landings") > 0).select("user_id", ts), window_micros
    )
    return (
        lookup_join(events_by_ts, starts, ["user_id"], spread_by=["at"])
        .withColumn(
            "attempt_number",
            F.size(F.filter("starts", lambda start_ts: start_ts <= ts)),
        )
        .withColumn("start", F.get("starts", F.col("attempt_number") - 1))
        .filter(ts <= start + window_micros)
        .groupBy(
            "user_id", "attempt_number", from_epoch_micros(start).alias("started_at")
        )
        .agg(
            F.sum("landings").alias("landings"),
            from_epoch_micros(F.min(F.when(F.col("subscribed"), ts))).alias(
                "subscribed_at"
            ),
        )
    )


def _attempt_starts(landings: DataFrame, length: int) -> DataFrame:
    """Return an array of attempt start times for each user.

    Each start depends on the previous one, so a user's landings must be scanned in order. Each pass
    scans a bounded number of landings, which is enough for most users. The rest resume from their
    last known start in another pass, which finds at least one more start.
    """
    pending = checkpoint(
        landings.groupBy("user_id").agg(F.array(F.min("at")).alias("starts"))
    )
    completed = []
    while True:
        scanned = checkpoint(_walk(landings, pending, length))
        completed.append(scanned.filter(~F.col("stuck")).drop("stuck"))
        pending = scanned.filter("stuck").drop("stuck")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, completed)


def _walk(landings: DataFrame, known_starts: DataFrame, length: int) -> DataFrame:
    """Extend each user's ``starts``, setting ``stuck`` if a skipped landing could start an attempt.

    Time after the last known start is split into buckets of one attempt's length. For very frequent
    visitors, attempts start early in a bucket, so only the first ``LOOKAHEAD`` landings of each
    bucket are collected.
    """
    ts = F.col("at")
    last_start = F.element_at("starts", -1)
    rank = F.row_number().over(Window.partitionBy("user_id", "lap_end").orderBy(ts))
    skipped_until = F.when(F.col("rank") == LOOKAHEAD, F.col("lap_end"))

    def update_state(state: Column, landing: Column) -> Column:
        attempt_end = F.element_at(state["starts"], -1) + length
        with_new_start = state.withField(
            "starts", F.array_append(state["starts"], landing["at"])
        )
        return (
            F.when(state["stuck"], state)
            .when(landing["at"] > attempt_end, with_new_start)
            .when(
                landing["skipped_until"] > attempt_end,
                state.withField("stuck", F.lit(True)),
            )
            .otherwise(state)
        )

    final_state = F.aggregate(
        "landings", named_struct(starts=F.col("starts"), stuck=False), update_state
    )
    landing_list = F.collect_list(named_struct(at=ts, skipped_until=skipped_until))
    return (
        lookup_join(landings, known_starts, ["user_id"], spread_by=["at"])
        .filter(ts >= last_start)
        .withColumn(
            "lap_end",
            last_start + (integer_divide(ts - last_start - 1, length) + 1) * length,
        )
        # Spark applies this rank limit within each task before the shuffle.
        .withColumn("rank", rank)
        .filter(F.col("rank") <= LOOKAHEAD)
        .groupBy("user_id", "starts")
        .agg(F.sort_array(landing_list).alias("landings"))
        .select("user_id", final_state.alias("walk"))
        .select("user_id", "walk.starts", "walk.stuck")
    )
