"""Compare sketch and sampling estimates with exact results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortflow.functions.times import MICROS_PER_DAY, from_epoch_micros
from cohortflow.operators import sketches
from cohortflow.plans.inputs import cleaned_events
from cohortflow.plans.sketches import queries
from tests.compare import assert_same_rows, rows, run_sql


@pytest.fixture(params=["awkward_data", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_with_exact(estimates_df, exact_rows, key_length):
    """Assert that both inputs have the same keys and return (estimated, exact) values per key."""
    estimates_by_key = {
        row[:key_length]: row[key_length:] for row in rows(estimates_df)
    }
    assert set(estimates_by_key) == {row[:key_length] for row in exact_rows}
    return [
        (estimates_by_key[row[:key_length]], row[key_length:]) for row in exact_rows
    ]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_users(spark, data_dir):
    exact_sql = """SELECT day, count(DISTINCT user_id) FILTER (age = 0) AS dau,
                      count(DISTINCT user_id) FILTER (age < 7), count(DISTINCT user_id)
               FROM (SELECT user_id, unnest(range(30))::INTEGER AS age, activity_date + age AS day
                     FROM active_days)
               GROUP BY day HAVING dau > 0"""
    estimates_df = queries.approx_active_users(spark, data_dir)
    for estimates, counts in pair_with_exact(
        estimates_df, run_sql(data_dir, exact_sql), 1
    ):
        assert estimates == approx_count(counts)


def test_funnel_by_country(spark, data_dir):
    exact_sql = """SELECT country, step, count(*), count(DISTINCT user_id)
               FROM staged JOIN steps ON event_name = step GROUP BY ALL"""
    estimates_df = queries.approx_funnel_by_country(spark, data_dir)
    for estimates, (events, users) in pair_with_exact(
        estimates_df, run_sql(data_dir, exact_sql), 2
    ):
        assert estimates == (events, approx_count(users))


def test_monthly_retention(spark, data_dir):
    monthly_users_sql = """SELECT date_trunc('month', activity_date)::DATE, list(user_id)
                FROM active_days GROUP BY 1"""
    users = {month: set(ids) for month, ids in run_sql(data_dir, monthly_users_sql)}
    exact_rows = [(a, b, users[a], users[b]) for a in users for b in users if a < b]
    estimates_df = queries.approx_monthly_retention(spark, data_dir)
    for (base, retained), (base_ids, later_ids) in pair_with_exact(
        estimates_df, exact_rows, 2
    ):
        assert base == approx_count(len(base_ids))
        assert retained == pytest.approx(
            len(base_ids & later_ids), abs=max(2, 0.02 * len(base_ids | later_ids))
        )
        assert 0 <= retained <= base


def test_monthly_retention_above_sketch_capacity(spark):
    month = F.explode(F.lit([0, 1])).alias("month")
    events = (
        spark.range(600_000)
        .select("id", month)
        .select(
            (F.col("id") + F.col("month") * 400_000).alias("user_id"),
            F.lit("login").alias("event_name"),
            from_epoch_micros(F.col("month") * (40 * MICROS_PER_DAY)).alias(
                "event_ts_utc"
            ),
        )
    )
    result = sketches.approx_monthly_retention(
        sketches.monthly_user_sketches(events)
    ).first()
    assert result.base_estimate == approx_count(600_000)
    assert result.retained_estimate == pytest.approx(200_000, abs=0.02 * 1_000_000)


def test_step_quantiles(spark, data_dir):
    exact_sql = "SELECT to_step, list(micros / 3.6e9 ORDER BY micros) FROM durations GROUP BY to_step"
    estimates_df = queries.approx_step_quantiles(spark, data_dir)
    for (n, *estimates), (hours,) in pair_with_exact(
        estimates_df, run_sql(data_dir, exact_sql), 1
    ):
        assert n == len(hours)
        for p, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((p - 0.005) * n)
            max_rank = math.ceil((p + 0.005) * n) + 1
            assert (
                hours[max(min_rank, 1) - 1] <= estimate <= hours[min(max_rank, n) - 1]
            )


def assert_heavy_users(estimates_df, exact_counts):
    estimates = dict(rows(estimates_df))
    total = sum(exact_counts.values())
    assert {user for user, n in exact_counts.items() if n >= total / 1000} <= set(
        estimates
    )
    for user, estimate in estimates.items():
        assert exact_counts[user] >= total / 2000
        assert abs(estimate - exact_counts[user]) <= total / 2000


def test_heavy_users(spark, data_dir):
    counts = dict(
        run_sql(data_dir, "SELECT user_id, count(*) FROM raw_events GROUP BY user_id")
    )
    assert_heavy_users(queries.approx_heavy_users(spark, data_dir), counts)


@pytest.mark.parametrize("partitions", [1, 16])
def test_heavy_users_followed_by_many_single_event_users(spark, partitions):
    row_id = F.col("id")
    user_id = F.when(row_id < 90_000, F.sqrt(row_id).cast("bigint")).otherwise(row_id)
    raw = spark.range(0, 400_000, numPartitions=partitions).select(
        user_id.alias("user_id")
    )
    assert_heavy_users(
        sketches.approx_heavy_users(raw), dict(rows(raw.groupBy("user_id").count()))
    )


def test_sampled_funnel(spark, data_dir):
    exact_rows = run_sql(data_dir, "SELECT step_index, step, users FROM step_stats")
    for (sampled, estimate), (users,) in pair_with_exact(
        queries.sampled_funnel(spark, data_dir), exact_rows, 2
    ):
        assert estimate == 10 * sampled
        assert abs(estimate - users) <= 15 * math.sqrt(users) + 10


def test_sampling_keeps_all_events_per_user_regardless_of_order_or_duplicates(
    spark, small_data
):
    events = cleaned_events(spark, small_data)
    sample = sketches.sample_users(events)
    resampled = sketches.sample_users(events.union(events).repartition(5))
    assert_same_rows(
        sample, events.join(resampled, "user_id", "left_semi").select(*events.columns)
    )
