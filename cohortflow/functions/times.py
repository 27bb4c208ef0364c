"""Arithmetic on ``TIMESTAMP_NTZ`` columns and calendar periods.

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` first convert these timestamps to
the session time zone, which shifts results near daylight saving transitions. These functions only
add and subtract intervals, so a day always has 24 hours.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.functions.numbers import as_column, integer_divide

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def time_literal(time: datetime | None) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal; ``lit`` alone would apply the system time zone."""
    return F.lit(time.isoformat(sep=" ") if time else None).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of whole microseconds from ``start`` to ``end``."""
    return integer_divide(as_column(end) - as_column(start), F.expr(_MICROSECOND))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional hours."""
    return micros_between(start, end) / MICROS_PER_HOUR


def add_micros(time: Column | str, micros: Column | int) -> Column:
    return as_column(time) + F.expr(_MICROSECOND) * micros


def epoch_micros(time: Column | str) -> Column:
    return micros_between(F.expr(_EPOCH), time)


def from_epoch_micros(micros: Column | str) -> Column:
    return add_micros(F.expr(_EPOCH), as_column(micros))


def floor_time(time: Column | str, bucket_micros: int) -> Column:
    """Round ``time`` down to the start of its time bucket of width ``bucket_micros``."""
    return add_micros(time, -F.pmod(epoch_micros(time), F.lit(bucket_micros)))


def to_instant(time: Column | str) -> Column:
    """Convert a UTC ``time`` to ``TIMESTAMP_LTZ``, which watermarks and session windows require."""
    return F.timestamp_micros(epoch_micros(time))


def from_instant(instant: Column | str) -> Column:
    return from_epoch_micros(F.unix_micros(instant))


@dataclass(frozen=True)
class Period:
    """A calendar granularity. Each period is identified by its start date."""

    start_of: Callable[[Column], Column]
    plus: Callable[[Column, Column | int], Column]
    between: Callable[[Column, Column], Column]


DAILY = Period(
    start_of=lambda time: time.cast("date"),
    plus=F.date_add,
    between=lambda start, end: F.datediff(end, start),
)
WEEKLY = Period(
    start_of=lambda time: F.trunc(time.cast("date"), "week"),
    plus=lambda start, weeks: F.date_add(start, weeks * 7),
    between=lambda start, end: integer_divide(F.datediff(end, start), 7).cast("int"),
)
MONTHLY = Period(
    start_of=lambda time: F.trunc(time.cast("date"), "month"),
    plus=F.add_months,
    between=lambda start, end: (F.year(end) - F.year(start)) * 12
    + F.month(end)
    - F.month(start),
)
