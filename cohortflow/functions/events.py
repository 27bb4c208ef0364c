"""Predicates and aggregates on the columns of a cleaned event log."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.functions.numbers import as_column
from cohortflow.functions.text import lookup
from cohortflow.functions.times import MICROS_PER_DAY, epoch_micros, add_micros
from cohortflow.lifecycle import PLATFORM_OF_DEVICE

# Sort order for a user's events. The unique event ID breaks timestamp ties.
EVENT_ORDER = ("event_ts_utc", "event_id")


def is_event(*names: str) -> Column:
    return F.col("event_name").isin(*names)


def event_date() -> Column:
    return F.col("event_ts_utc").cast("date")


def event_sort_key() -> Column:
    """Return a numeric sort key equivalent to ``EVENT_ORDER``.

    A fixed-width key allows hash aggregation, whereas a struct would force sort aggregation.
    """
    return epoch_micros("event_ts_utc").cast("decimal(18,0)") * Decimal(
        2**64
    ) + F.col("event_id")


def platform(platform_by_device: Mapping[str, str] = PLATFORM_OF_DEVICE) -> Column:
    return F.coalesce(lookup("device_type", platform_by_device), F.lit("other"))


def has_event(*names: str) -> Column:
    """Aggregate function: return whether the group contains any of the named events."""
    return F.bool_or(is_event(*names))


def first_event_time(*names: str) -> Column:
    """Aggregate function: return the earliest timestamp of the named events, or null."""
    return F.min(F.when(is_event(*names), F.col("event_ts_utc")))


def last_event_time(*names: str) -> Column:
    """Aggregate function: return the latest timestamp of the named events, or null."""
    return F.max(F.when(is_event(*names), F.col("event_ts_utc")))


def first_event(*columns: str, where: Column | None = None) -> Column:
    """Aggregate function: return the first match's timestamp, ID and ``columns`` as a struct."""
    return F.min(_sortable_event_struct(columns, where))


def last_event(*columns: str, where: Column | None = None) -> Column:
    """Aggregate function: return the last match's timestamp, ID and ``columns`` as a struct."""
    return F.max(_sortable_event_struct(columns, where))


def _sortable_event_struct(columns: tuple[str, ...], where: Column | None) -> Column:
    event = F.struct(*EVENT_ORDER, *columns)
    return event if where is None else F.when(where, event)


def subscribed_within(days: int) -> Column:
    """Return whether ``subscribe_time`` is at most ``days`` after ``signup_time``; never null.

    There is no lower bound: a user who subscribed before signing up counts as converted.
    """
    within_window = F.col("subscribe_time") <= add_micros(
        "signup_time", days * MICROS_PER_DAY
    )
    return F.coalesce(within_window, F.lit(False))


def has_churned(
    last_active: Column | str, as_of: Column | date, inactive_days: int
) -> Column:
    """Return whether the ``last_active`` date is at least ``inactive_days`` before ``as_of``."""
    return as_column(last_active).cast("date") <= F.date_sub(
        F.lit(as_of), inactive_days
    )
