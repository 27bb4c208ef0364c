"""Lateness filtering and deduplication helpers for delivery streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.times import MICROS_PER_HOUR, add_micros
from cohortflow.lifecycle import LATENESS_HOURS


def is_timely() -> Column:
    """Check that a normalized delivery has a user ID and is neither too late nor future-dated.

    The predicate uses only the row itself, so unlike a watermark it is independent of batch
    boundaries. It also stops a bad client clock, such as one set to 2038, advancing the watermark.
    """
    event_time = F.col("event_ts_utc")
    is_on_time = F.col("received_at").between(
        event_time, add_micros(event_time, LATENESS_HOURS * MICROS_PER_HOUR)
    )
    return F.col("user_id").isNotNull() & is_on_time


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit each key once, in the batch where it first appears. Requires ``update`` output mode.

    ``dropDuplicates`` would shuffle every row of a hot key to one task, whereas an aggregation
    combines them map-side first. A key is new if all of its rows share one batch timestamp.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*key_cols)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )
