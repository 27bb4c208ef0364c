"""Skew-resistant window functions over each user's events.

A shared or automated account can produce a third of the log, so ``Window.partitionBy("user_id")``
does not scale. Timelines are instead range-partitioned into slices, using a bounded sample of
events as boundaries. Nearly all users stay unsplit, while high-volume users are split regardless of
how their events cluster in time. Windows run per slice and stay exact across boundaries because:

* a boundary event belongs to both adjacent slices, so ``lead`` and ``lag`` see the correct rows;
* running aggregates include the partial aggregates of preceding slices, one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortflow.functions.events import EVENT_ORDER
from cohortflow.operators.skew import bounded_sample, sample_limit

_SLICE_KEY = ["user_id", "slice"]


def with_slice(events: DataFrame) -> DataFrame:
    """Add a per-user ``slice`` index that increases in event order, or null for unsplit users."""
    return (
        _overlapping_slices(events)
        .filter(~F.col("_ends_slice"))
        .select(*events.columns, "slice")
    )


def with_next(events: DataFrame, **columns: str) -> DataFrame:
    """Slice ``events`` and add values of the user's next event, e.g. ``next_name="event_name"``."""
    lead_cols = {
        name: F.lead(source).over(_slice_order()) for name, source in columns.items()
    }
    return (
        _overlapping_slices(events)
        .withColumns(lead_cols)
        .filter(~F.col("_ends_slice"))
        .select(*events.columns, "slice", *columns)
    )


def with_previous(events: DataFrame, **columns: str) -> DataFrame:
    """Slice ``events`` and add values of the user's previous event."""
    lag_cols = {
        name: F.lag(source).over(_slice_order()) for name, source in columns.items()
    }
    return (
        _overlapping_slices(events)
        .withColumns(lag_cols)
        .filter(F.col("_ends_slice") | ~F.col("_at_cut"))
        .select(*events.columns, "slice", *columns)
    )


def with_running_count(timeline: DataFrame, name: str, condition: Column) -> DataFrame:
    """Add a per-user running count of matching rows to sliced events, including the current row."""
    return _with_running_aggregate(
        timeline,
        name,
        F.count_if(condition),
        F.sum,
        lambda acc, x: F.coalesce(acc, F.lit(0)) + x,
    )


def with_last_value(timeline: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the user's last non-null ``value`` to sliced events, including the current row."""
    ordered_value = F.when(
        value.isNotNull(), F.struct(*EVENT_ORDER, value.alias("value"))
    )
    filled = _with_running_aggregate(
        timeline, name, F.max(ordered_value), F.max, F.greatest
    )
    return filled.withColumn(name, F.col(name)["value"])


def _with_running_aggregate(
    timeline: DataFrame,
    name: str,
    aggregate: Column,
    merge_slices: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    preceding_slices = (
        Window.partitionBy("user_id")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Unsplit users have no preceding slices, so this has at most two rows per boundary.
    prefix_aggregates = (
        timeline.filter(F.col("slice").isNotNull())
        .groupBy(*_SLICE_KEY)
        .agg(aggregate.alias("_total"))
        .select(
            *_SLICE_KEY, merge_slices("_total").over(preceding_slices).alias("_carried")
        )
    )
    running_window = _slice_order().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        timeline.withColumn(name, aggregate.over(running_window))
        .join(F.broadcast(prefix_aggregates), _SLICE_KEY, "left")
        .select(*timeline.columns, combine(F.col("_carried"), F.col(name)).alias(name))
    )


def _slice_order() -> WindowSpec:
    return Window.partitionBy(*_SLICE_KEY).orderBy(*EVENT_ORDER)


def _overlapping_slices(events: DataFrame) -> DataFrame:
    """Assign slice indexes, duplicating each boundary event (``_at_cut``).

    One copy ends the preceding slice (``_ends_slice``) and the other starts the next.
    """
    sort_key = F.struct(*EVENT_ORDER)
    boundaries = (
        bounded_sample(events, ["user_id", *EVENT_ORDER])
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_cuts"))
    )
    df = events.join(F.broadcast(boundaries), "user_id", "left").withColumns(
        {"_place": sort_key, "_passed": F.when(F.col("_cuts").isNotNull(), 0)}
    )

    # Binary search for the number of boundaries at or before each event. It is unrolled because
    # lambda expressions fall back from codegen, which would copy the boundaries into every row.
    for bit in reversed(range(sample_limit(events.sparkSession).bit_length())):
        step = 1 << bit
        next_index_sql = (
            f"_passed + IF(get(_cuts, _passed + {step - 1}) <= _place, {step}, 0)"
        )
        df = df.withColumn("_passed", F.expr(next_index_sql))

    index = F.col("_passed")
    is_boundary = F.get("_cuts", index - 1).eqNullSafe(F.col("_place"))
    slices = F.when(F.col("_at_cut"), F.array(index, index - 1)).otherwise(
        F.array(index)
    )
    return (
        df.select(*events.columns, index, is_boundary.alias("_at_cut"))
        .select(
            *events.columns, "_at_cut", F.posexplode(slices).alias("_copy", "slice")
        )
        .withColumn("_ends_slice", F.col("_copy") == 1)
    )
