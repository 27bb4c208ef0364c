"""Tests for rounding and timestamp arithmetic."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from cohortflow.functions import times
from cohortflow.functions.events import event_sort_key
from cohortflow.functions.numbers import percent, rounded_ratio
from tests.samples import TICK, event, raw_frame


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_percent_matches_decimal_arithmetic(spark):
    denominators = F.explode(F.lit([3, 160, 800, 20_000, 10**13])).alias("whole")
    pairs_df = spark.range(2_000).select(F.col("id").alias("part"), denominators)
    for numerator, denominator, actual in pairs_df.select(
        "*", percent("part", "whole")
    ).collect():
        assert actual == float(
            (Decimal(100 * numerator) / denominator).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )


def test_percent_is_null_for_zero_denominator_and_exact_for_large_values(spark):
    large_value_pct = percent(F.lit(201 * 10**10), F.lit(2 * 10**14))
    assert evaluate(spark, percent(F.lit(1), F.lit(0)), large_value_pct) == (None, 1.01)


def test_ratio_rounds_half_away_from_zero_and_avoids_negative_zero(spark):
    midpoint, near_zero = evaluate(
        spark, rounded_ratio(F.lit(-1005), 1000), rounded_ratio(F.lit(-4), 1000)
    )
    assert (midpoint, math.copysign(1, near_zero)) == (-1.01, 1)


def test_time_functions_ignore_dst_in_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    start = times.time_literal(datetime(2024, 3, 10, 1))
    end = times.time_literal(dst_gap_time)
    assert evaluate(
        spark,
        times.hours_between(start, end),
        times.add_micros(start, 90 * times.MICROS_PER_MINUTE),
        times.floor_time(end, times.MICROS_PER_HOUR),
        times.from_instant(times.to_instant(end)),
    ) == (1.5, dst_gap_time, datetime(2024, 3, 10, 2), dst_gap_time)


def test_floor_time_rounds_down_before_epoch(spark):
    timestamp = times.time_literal(datetime(1970, 1, 1) - TICK)
    assert evaluate(spark, times.floor_time(timestamp, times.MICROS_PER_DAY)) == (
        datetime(1969, 12, 31),
    )


def test_weeks_start_on_monday(spark):
    sunday = times.time_literal(datetime(2024, 3, 10, 23, 59))
    assert evaluate(spark, times.WEEKLY.start_of(sunday)) == (date(2024, 3, 4),)


def test_event_sort_key_orders_by_timestamp_and_id_for_extreme_values(spark):
    epoch = datetime(1970, 1, 1)
    timestamps = [
        datetime(1000, 1, 1),
        epoch - TICK,
        epoch,
        epoch + TICK,
        datetime(9999, 12, 30),
    ]
    sorted_pairs = [(ts, i) for ts in timestamps for i in (-(2**63), -1, 0, 2**63 - 1)]
    raw_df = raw_frame(
        spark, [event(i, n, "login", ts) for n, (ts, i) in enumerate(sorted_pairs)]
    )
    events_df = raw_df.withColumnRenamed("event_timestamp", "event_ts_utc").orderBy(
        "user_id"
    )
    sort_keys = [row[0] for row in events_df.select(event_sort_key()).collect()]
    assert sort_keys == sorted(set(sort_keys))
