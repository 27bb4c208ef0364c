"""Tests for the physical plan properties that determine how queries scale."""

from __future__ import annotations

import re
import time

import pytest

from cohortflow.jobs.warehouse import Warehouse
from cohortflow.operators import retention
from cohortflow.plans.catalog import all_queries, topic_queries
from cohortflow.plans.inputs import cleaned_events

QUERIES = all_queries()
SINGLE_SCAN_QUERIES = (
    "funnel_conversion",
    "median_step_hours",
    "step_hours_by_device",
    "cross_device_conversion",
    "conversion_by_country",
    "cohort_conversion",
    "funnel_cube",
    "retention_matrix",
    "retention_by_device",
    "weekly_retention_triangle",
    "rolling_active_users",
    "churn_by_cohort",
    "churn_by_device",
    "churn_history",
    "user_sessions",
    "staging_checks",
)


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "topic", ["quality", "funnel", "retention", "churn", "journeys"]
)
def test_reports_avoid_python_udfs_and_use_equi_joins(spark, small_data, plan, topic):
    for name, query in topic_queries(topic).items():
        plan_text = plan(query(spark, small_data))
        assert not re.search(
            "Python|Pandas|InArrow|Cartesian|NestedLoop", plan_text
        ), name


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_event_log_is_scanned_once(spark, small_data, plan, name):
    result = QUERIES[name](spark, small_data)
    result.collect()
    assert plan(result).split("== Initial Plan ==")[0].count("FileScan") == 1


def test_milestones_read_three_columns_and_shuffle_once(spark, small_data, plan):
    plan_text = plan(QUERIES["user_milestones"](spark, small_data))
    assert (
        "struct<user_id:bigint,event_name:string,event_timestamp:timestamp_ntz>"
        in plan_text
    )
    assert plan_text.count("Exchange") == 1 and "partial_min" in plan_text


def test_event_name_filters_are_pushed_down_to_fact_table(
    spark, small_data, tmp_path, plan
):
    events = cleaned_events(spark, small_data)
    facts = Warehouse(spark, str(tmp_path)).derive(["fact_events"], events)[
        "fact_events"
    ]
    assert "PushedFilters: [In(event_name" in plan(retention.daily_activity(facts))


@pytest.mark.parametrize(
    "name", ["event_gaps", "plan_state", "plan_history", "daily_subscribers"]
)
def test_event_windows_are_partitioned_by_user_and_slice(spark, small_data, plan, name):
    plan_text = plan(QUERIES[name](spark, small_data))
    assert re.search(r"windowspecdefinition\(user_id#\w+, slice#", plan_text)
    assert not re.search(r"windowspecdefinition\(user_id#\w+, event_ts_utc#", plan_text)


def test_slicing_plans_quickly_with_many_shuffle_partitions(
    spark, small_data, plan, configure
):
    configure("spark.sql.shuffle.partitions", 100_000)
    start_time = time.monotonic()
    plan_text = plan(QUERIES["plan_history"](spark, small_data))
    assert len(plan_text) < 100_000 and time.monotonic() - start_time < 60
