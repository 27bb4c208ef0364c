"""Tests that skew-handling operators distribute hot keys and still return exact results."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortflow.functions.events import is_event
from cohortflow.functions.times import from_epoch_micros
from cohortflow.operators import (
    attempts,
    churn,
    dimensions,
    ordered_funnel,
    skew,
    timeline,
)
from cohortflow.operators.quantiles import exact_quantiles
from cohortflow.plans.catalog import sql_definition
from cohortflow.plans.funnel import queries
from cohortflow.sources.datasets import create_small_df
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import at, events_frame


@pytest.fixture
def flood(spark):
    """Return 6,000 skewed events: a third belong to user 0 and share a single timestamp."""
    row_id = F.col("id")
    is_hot_key = row_id % 3 == 0
    return spark.range(6_000).select(
        row_id.alias("event_id"),
        F.when(is_hot_key, 0).otherwise(row_id % 500).alias("user_id"),
        F.when(row_id % 97 == 0, "signup").otherwise("login").alias("event_name"),
        from_epoch_micros(F.when(is_hot_key, 25).otherwise(row_id * 7 % 51)).alias(
            "event_ts_utc"
        ),
    )


def test_single_user_burst_is_split_into_many_slices(flood):
    slice_sizes = timeline.with_slice(flood).groupBy("user_id", "slice").count()
    total_rows, max_slice_rows = slice_sizes.agg(F.sum("count"), F.max("count")).first()
    assert total_rows == 6_000
    assert max_slice_rows < 6_000 / 10


def test_sample_is_bounded_and_independent_of_partitioning(spark, flood, configure):
    configure(skew.MIN_SPLIT_ROWS_SETTING, 1)
    sample = skew.bounded_sample(flood, ["user_id", "event_id"])
    assert sample.count() == skew.sample_limit(spark)
    assert_same_rows(
        sample, skew.bounded_sample(flood.repartition(7), ["user_id", "event_id"])
    )


@pytest.mark.parametrize(("piece_rows", "partitions"), [(1, 64), (200, 4), (10**9, 4)])
def test_sliced_windows_match_per_user_windows(
    flood, configure, piece_rows, partitions
):
    configure(skew.MIN_SPLIT_ROWS_SETTING, piece_rows)
    configure("spark.sql.shuffle.partitions", partitions)
    signup_id = F.when(is_event("signup"), F.col("event_id"))
    user_window = Window.partitionBy("user_id").orderBy("event_ts_utc", "event_id")

    def apply_window(*functions):
        return flood.select(
            "*", *(function.over(user_window) for function in functions)
        )

    lead_df = timeline.with_next(flood, following="event_id")
    count_df = timeline.with_running_count(lead_df, "signups", is_event("signup"))
    assert_same_rows(
        count_df.drop("slice"), apply_window(F.lead("event_id"), F.count(signup_id))
    )

    lag_df = timeline.with_previous(flood, previous="event_id")
    forward_filled_df = timeline.with_last_value(lag_df, "last_signup", signup_id)
    expected = apply_window(F.lag("event_id"), F.last(signup_id, ignorenulls=True))
    assert_same_rows(forward_filled_df.drop("slice"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_lookup_join_strategies_match_plain_join(
    spark, flood, configure, how, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(skew.BROADCAST_BYTES_SETTING, broadcast_bytes)
    lookup = spark.range(400).select(
        (F.col("id") % 300).alias("user_id"), F.col("id").alias("tag")
    )
    result = skew.lookup_join(flood, lookup, ["user_id"], ["event_id"], how)
    assert_same_rows(result, flood.join(lookup, "user_id", how))


def test_long_strings_and_arrays_count_toward_broadcast_limit(spark, configure):
    configure(skew.BROADCAST_BYTES_SETTING, 1_000)
    df = spark.range(3)
    assert skew.is_broadcastable(df)
    assert not skew.is_broadcastable(df.withColumn("text", F.lit("é" * 200)))
    assert not skew.is_broadcastable(
        df.withColumn("numbers", F.sequence(F.lit(1), F.lit(50)))
    )


def test_salted_join_distributes_hot_key_across_all_partitions(flood, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    joined = skew.salted_join(
        flood, flood.groupBy("user_id").count(), ["user_id"], ["event_id"]
    )
    user_partitions = (
        joined.select("user_id", F.spark_partition_id()).distinct().collect()
    )
    assert len([row for row in user_partitions if row.user_id == 0]) == 4


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(3)
    groups = {
        "one": [5],
        "two": [1, 2],
        "tied": [0] * 500 + [rng.randrange(-9, 9) for _ in range(100)],
        "wide": [rng.randrange(-(10**14), 10**14) for _ in range(700)],
        "bucket edges": [
            k * 2**24 + offset for k in (-1, 0, 1, 2) for offset in (-1, 0, 1)
        ],
    }
    values = [
        (name, value) for name, members in groups.items() for value in [*members, None]
    ]
    quantiles = {"low": 0, "quartile": 0.25, "median": 0.5, "tail": 0.999, "high": 1}
    df = create_small_df(
        spark, [*values, ("all null", None)], "name string, micros bigint"
    )
    result = exact_quantiles(df, "micros", quantiles, by=["name"]).collect()
    assert {row.name: row.sample_size for row in result} == {
        n: len(v) for n, v in groups.items()
    }
    for row in result:
        expected = np.quantile(groups[row.name], list(quantiles.values()))
        assert [float(row[name]) for name in quantiles] == pytest.approx(
            expected, rel=1e-12
        )


@pytest.mark.parametrize("lookahead", [1, 3, 256])
def test_conversion_attempts_are_exact_for_any_lookahead(spark, monkeypatch, lookahead):
    monkeypatch.setattr(attempts, "LOOKAHEAD", lookahead)
    rng = random.Random(5)
    landings = sorted(
        (user, at(hours=rng.randrange(24 * 150))) for user in [0, 0, 0, 1, 2] * 30
    )
    starts = []
    for user, time in landings:
        if (
            not starts
            or starts[-1][0] != user
            or time > starts[-1][1] + timedelta(days=30)
        ):
            starts.append((user, time))

    result = attempts.conversion_attempts(
        events_frame(spark, [(user, "landing_page", time) for user, time in landings])
    )
    assert_same_rows(result.select("user_id", "started_at"), starts)
    assert result.agg(F.sum("landings")).first()[0] == len(landings)


def test_ordered_funnels_are_exact_with_multilevel_pruning(
    spark, small_data, monkeypatch, configure
):
    configure(skew.MIN_SPLIT_ROWS_SETTING, 200)
    monkeypatch.setattr(ordered_funnel, "CHUNK_EVENTS", 80)
    monkeypatch.setattr(ordered_funnel, "CHUNK_SLICES", 2)
    query = queries.ordered_funnels
    assert_matches_sql(query(spark, small_data), sql_definition(query), small_data)


def test_ordered_funnels_find_rare_steps_in_long_histories(spark, monkeypatch):
    monkeypatch.setattr(ordered_funnel, "CHUNK_EVENTS", 25)
    monkeypatch.setattr(ordered_funnel, "CHUNK_SLICES", 2)
    rng = random.Random(8)
    steps = ["signup", "cancel", "signup", "subscribe", "login"]
    histories = [rng.choices(steps, [1, 1, 1, 1, 150], k=400) for _ in range(25)]
    depths = []
    for history in histories:
        matched_days = []
        for day, name in enumerate(history):
            if len(matched_days) < len(steps) and name == steps[len(matched_days)]:
                matched_days.append(day)
        depths.append(sum(day - matched_days[0] <= 200 for day in matched_days))

    actions = [
        (u, name, at(days=d))
        for u, h in enumerate(histories)
        for d, name in enumerate(h)
    ]
    definitions = create_small_df(
        spark,
        [("rare", i, name) for i, name in enumerate(steps)],
        "funnel_name string, step_index int, event_name string",
    )
    result = ordered_funnel.ordered_funnels(
        events_frame(spark, actions), definitions, 200
    )
    expected = [(i, sum(depth > i for depth in depths)) for i in range(len(steps))]
    assert_same_rows(result.select("step_index", "users"), expected)


@pytest.mark.parametrize("stored_dimension", [False, True])
def test_user_with_many_device_types_does_not_skew_partitions(
    flood, configure, stored_dimension
):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    device = (
        F.when(F.col("user_id") == 0, F.col("event_id")).otherwise(0).cast("string")
    )
    events = flood.withColumns({"device_type": device, "country": F.lit("US")})
    if stored_dimension:
        user_facts = dimensions.user_facts(events)
        dim = dimensions.dim_users(events)
        result = dimensions.attach_segment(
            user_facts, dim, "device_type", distinct=True
        )
    else:
        result = dimensions.user_facts(events, by=["country", "device_type"])
    sizes = [
        size for _, size in result.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) > 2_500 and max(sizes) < sum(sizes) / 4


def test_distinct_segments_do_not_require_stored_dimension(spark):
    events = events_frame(
        spark, [(1, "login", at(), device, "US") for device in ("web", "ios")]
    )
    flags = churn.churn_flags(
        dimensions.user_facts(events, by=["country", "device_type"])
    )
    users = [
        churn.churn_by_segment(flags, None, "country", d).first()[1]
        for d in (False, True)
    ]
    assert users == [2, 1]
