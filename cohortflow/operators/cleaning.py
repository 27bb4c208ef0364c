"""Normalisation and filtering of raw events into the cleaned log used by all analytics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.events import is_event
from cohortflow.functions.text import lower_trimmed, trimmed_or_null, upper_trimmed
from cohortflow.lifecycle import LIFECYCLE_EVENTS


def normalize_events(raw: DataFrame) -> DataFrame:
    """Normalise strings and rename the timestamp to ``event_ts_utc``. Drops no rows or columns."""
    return raw.withColumnRenamed("event_timestamp", "event_ts_utc").withColumns(
        {
            "event_name": lower_trimmed("event_name"),
            "device_type": lower_trimmed("device_type"),
            "country": upper_trimmed("country"),
            "plan_type": trimmed_or_null("plan_type"),
        }
    )


def stage_events(
    raw: DataFrame, allowed_events: Sequence[str] = LIFECYCLE_EVENTS
) -> DataFrame:
    """Normalise and keep events with a user id, timestamp and allowed name. Does not deduplicate."""
    return normalize_events(raw).filter(
        F.col("user_id").isNotNull()
        & F.col("event_ts_utc").isNotNull()
        & is_event(*allowed_events)
    )


def adapt_log(
    df: DataFrame, *, user: str, name: str, time: str, event_id: str
) -> DataFrame:
    """Map another product's event log to the cleaned event schema, given its column names."""
    return df.dropna(subset=[user, name, time]).select(
        F.col(event_id).alias("event_id"),
        F.col(user).alias("user_id"),
        lower_trimmed(name).alias("event_name"),
        F.col(time).alias("event_ts_utc"),
    )
