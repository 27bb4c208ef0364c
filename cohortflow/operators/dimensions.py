"""The star schema: the event fact table and the user dimensions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from cohortflow.functions.events import (
    event_sort_key,
    first_event_time,
    last_event_time,
)
from cohortflow.lifecycle import ACTIVITY_EVENTS, SUBSCRIPTION_FUNNEL, Step
from cohortflow.operators.skew import salted_join, sample_limit

FACT_SCHEMA = (
    "event_id bigint, user_id bigint, event_name string, event_ts_utc timestamp_ntz, "
    "device_type string, country string, plan_type string"
)
FACT_COLUMNS = tuple(field.split()[0] for field in FACT_SCHEMA.split(","))
DIM_USERS_KEY = ("user_id", "country", "device_type")


def fact_events(events: DataFrame) -> DataFrame:
    """Select the fact table columns from cleaned events."""
    return events.select(*FACT_COLUMNS)


def first_last_seen_aggs() -> list[Column]:
    """Return aggregate expressions for ``first_seen_at`` and ``last_seen_at``."""
    return [
        F.min("event_ts_utc").alias("first_seen_at"),
        F.max("event_ts_utc").alias("last_seen_at"),
    ]


def dim_users(events: DataFrame) -> DataFrame:
    """Return one row per user, country and device. A user can have multiple rows."""
    return events.groupBy(*DIM_USERS_KEY).agg(*first_last_seen_aggs())


def dim_users_unique(events: DataFrame, steps: Sequence[Step] = ()) -> DataFrame:
    """Return one row per user, with the country and device of their first event.

    Includes the first timestamp of each of ``steps``. ``min_by`` on strings requires a sort, so
    events are first hash-aggregated to one row per user, country and device.
    """
    return (
        events.groupBy(*DIM_USERS_KEY)
        .agg(
            F.min(event_sort_key()).alias("place"),
            *first_last_seen_aggs(),
            *(first_event_time(step.event).alias(step.time) for step in steps),
        )
        .groupBy("user_id")
        .agg(
            *(
                F.min_by(name, "place").alias(name)
                for name in ("country", "device_type")
            ),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            *(F.min(step.time).alias(step.time) for step in steps),
        )
    )


def user_facts(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each user's milestones, ``signup_date`` and ``last_active_date`` in one pass.

    With ``by``, return one row per user and observed combination of those attributes, each with
    facts computed over all of the user's events. This is equivalent to joining the per-user tables
    to the dimension, but avoids scanning the events once per table. Attributes are free text, so
    one user can have as many combinations as events; these are salted to avoid skew.
    """
    facts = {
        step.time: (first_event_time(step.event), F.min)
        for step in SUBSCRIPTION_FUNNEL.steps
    }
    facts["signup_date"] = (first_event_time("signup").cast("date"), F.min)
    facts["last_active_date"] = (last_event_time(*ACTIVITY_EVENTS).cast("date"), F.max)
    aggregates = [fact.alias(name) for name, (fact, _) in facts.items()]
    if not by:
        return events.groupBy("user_id").agg(*aggregates)
    partials = group_with_salt(events, by).agg(*aggregates)
    return propagate_user_facts(
        partials, by, {name: merge for name, (_, merge) in facts.items()}
    )


def group_with_salt(
    events: DataFrame, by: Sequence[str], detail_columns: Sequence[str] = ()
) -> GroupedData:
    """Group events into the salted grouping sets that ``propagate_user_facts`` expects.

    A user's ``is_segment`` rows, one per combination of ``by``, are distributed over a bounded
    number of salt buckets. Each non-empty bucket also gets a subtotal row, and each combination
    of ``detail_columns`` gets an unsalted row.
    """
    salt = F.pmod(F.xxhash64(*by), sample_limit(events.sparkSession))
    grouping_sets = [["user_id", "salt", "is_segment", *by], ["user_id", "salt"]]
    grouping_sets += [["user_id", *detail_columns]] if detail_columns else []
    salted = events.withColumns({"salt": salt, "is_segment": F.lit(True)})
    return salted.groupingSets(grouping_sets, *grouping_sets[0], *detail_columns)


def user_facts_window() -> WindowSpec:
    """Return a window partitioning subtotals and details by user, and segments by user and salt."""
    return Window.partitionBy("user_id", F.when(F.col("is_segment"), F.col("salt")))


def propagate_user_facts(
    df: DataFrame, by: Sequence[str], merge_funcs: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Return the segment rows with user-level minimums and maximums.

    The first window merges each user's per-salt subtotals. The second propagates the result from
    each subtotal row to the segment rows with the same salt.
    """
    for window in (user_facts_window(), Window.partitionBy("user_id", "salt")):
        merged = {name: merge(name).over(window) for name, merge in merge_funcs.items()}
        df = df.withColumns(merged).filter(F.col("salt").isNotNull())
    return df.filter("is_segment").select("user_id", *by, *merge_funcs)


def attach_segment(
    per_user: DataFrame, dim: DataFrame | None, by: str, distinct: bool = False
) -> DataFrame:
    """Join the user attribute ``by`` from the stored dimension ``dim`` on ``user_id``.

    Each row is repeated once per matching dimension row or, with ``distinct``, once per value of
    ``by`` for that user. The join is salted to handle skewed users. Without ``dim``, the input must
    already be at the dimension's grain, like the output of ``user_facts``.
    """
    if dim is None:
        return per_user.dropDuplicates(["user_id", by]) if distinct else per_user
    segments = dim.select("user_id", by).distinct() if distinct else dim
    segments = segments.select(
        "user_id", by, F.xxhash64(*segments.columns).alias("_row")
    )
    return salted_join(segments, per_user, ["user_id"], ["_row"]).select(
        *per_user.columns, by
    )
