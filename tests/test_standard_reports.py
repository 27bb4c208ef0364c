"""Test the standard reports against hand-computed results for a small event log."""

from __future__ import annotations

from datetime import date

import pytest

from cohortflow.jobs.reports import csv_to_reports
from cohortflow.jobs.warehouse import Warehouse
from cohortflow.lifecycle import Funnel
from cohortflow.operators import churn, conversion, funnel, retention, subscriptions
from tests.compare import assert_same_rows, rows
from tests.samples import HEADER

# Synthetic users. 1 has two devices and subscribes at exactly 30 days. 2 bounces and has mixed-case,
# untrimmed values. 3 signs up but is never active. 4 is inactive on day 0, misses the conversion
# window by one second and is last active on the churn cutoff. 5 subscribes before signing up and
# has no landing_page event. 6 is active after the as-of date without signing up. 7 has only an
# unknown event.
LOG = """\
1,1,landing_page,2024-01-01 10:00:00,web,US,
2,1,signup,2024-01-01 10:30:00,web,US,free
3,1,verify_email,2024-01-01 11:30:00,web,US,free
4,1,start_trial,2024-01-01 13:30:00,web,US,basic
5,1,feature_use,2024-01-02 00:00:00,web,US,basic
6,1,login,2024-01-02 09:00:00,web,US,basic
7,1,login,2024-01-08 09:00:00,ios,US,basic
8,1,subscribe,2024-01-31 10:30:00,web,US,pro
9,2," Landing_Page ",2024-01-01 08:00:00," WEB "," in "," "
10,3,landing_page,2024-01-01 09:00:00,android,IN,
11,3,signup,2024-01-01 10:00:00,android,IN,free
12,4,landing_page,2024-01-01 23:00:00,android,IN,
13,4,signup,2024-01-01 23:45:00,android,IN,free
14,4,verify_email,2024-01-02 00:15:00,android,IN,free
15,4,start_trial,2024-01-02 01:15:00,android,IN,basic
16,4,subscribe,2024-01-31 23:45:01,android,IN,pro
17,4,login,2024-10-31 23:59:59,android,IN,pro
18,4,cancel,2024-11-20 12:00:00,android,IN,pro
19,5,subscribe,2024-02-01 08:00:00,ios,UK,pro
20,5,signup,2024-02-02 08:00:00,ios,UK," Free "
21,5,login,2024-11-01 00:00:00,ios,UK,free
22,6,feature_use,2024-12-05 12:00:00,web,CA,
23,7,page_ping,2024-03-01 00:00:00,web,US,
"""

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
EXPECTED = {
    "funnel_counts": [(4, 4, 2, 2, 3)],
    "funnel_conversion": [(4, 4, 100.0, 2, 50.0, 2, 100.0, 3, 150.0)],
    "funnel_dropoff": [(1, 2, 0, 0)],
    "median_step_hours": [(0.75, 0.75, 1.5, 717.75)],
    "conversion_by_country": [
        ("CA", 0, 0, None),
        ("UK", 0, 1, None),
        ("US", 2, 2, 100.0),
        ("IN", 3, 1, 33.33),
    ],
    "conversion_by_device": [
        ("ios", 1, 2, 200.0),
        ("android", 2, 1, 50.0),
        ("web", 2, 1, 50.0),
    ],
    "cohort_conversion": [(FEBRUARY, 1, 1, 100.0), (JANUARY, 3, 1, 33.33)],
    "engagement_gap": [(3,)],
    "kpi_summary": [(100.0, 0.75)],
    "retention_matrix": [
        (date(2024, 2, 2), 0, 0, 0, 0, None, None, None),
        (JANUARY, 1, 2, 1, 2, 200.0, 100.0, 200.0),
    ],
    "retention_by_device": [
        ("android", None, None, None),
        ("ios", 100.0, 100.0, 100.0),
        ("web", 100.0, 100.0, 100.0),
    ],
    "recent_user_status": [
        (6, date(2024, 12, 5), 0),
        (5, date(2024, 11, 1), 0),
        (4, date(2024, 10, 31), 1),
        (1, date(2024, 1, 31), 1),
    ],
    "churn_by_cohort": [(FEBRUARY, 1, 0, 0.0), (JANUARY, 2, 2, 100.0)],
    "churn_by_device": [
        ("android", 1, 1, 100.0),
        ("ios", 2, 1, 50.0),
        ("web", 2, 1, 50.0),
    ],
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inbox")
    (input_dir / "events.csv").write_text(f"{HEADER}\n{LOG}")
    (input_dir / "cut short.csv").write_text(
        f"{HEADER}\n99,8,signup,2024-01-01 00:00:00,web,US,\n100"
    )
    return str(input_dir), str(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="module")
def published(spark, folders):
    return csv_to_reports(spark, *folders)


@pytest.fixture(scope="module")
def facts(published):
    return published.tables["fact_events"]


@pytest.mark.parametrize("name", EXPECTED)
def test_report(published, name):
    assert rows(published.reports[name]) == EXPECTED[name]


def test_tables_and_headline_metrics(spark, folders, published):
    assert list(published.reports) == list(EXPECTED)
    assert [table.count() for table in published.tables.values()] == [
        23,
        22,
        7,
        22,
        10,
        4,
        4,
    ]
    assert rows(published.headline()) == [(23, 100.0, 0.75, 50.0)]
    assert_same_rows(
        Warehouse(spark, folders[1]).read("load_report"),
        [("events.csv", 23, 0, True, 23), ("cut short.csv", 2, 1, False, 0)],
    )


def test_rerun_is_idempotent(spark, folders, published):
    csv_to_reports(spark, *folders)
    warehouse = Warehouse(spark.newSession(), folders[1])
    for name, table in published.tables.items():
        assert_same_rows(warehouse.read(name), table)
    for name, expected in EXPECTED.items():
        assert rows(warehouse.read(f"reports/{name}")) == expected


def test_tables_can_be_queried_by_name(spark, folders, published):
    Warehouse(spark, folders[1]).register(prefix="shop_")
    join_sql = "SELECT * FROM shop_fact_events JOIN shop_dim_users USING (user_id, device_type)"
    assert spark.sql(join_sql).count() == 22


def test_funnel_with_custom_steps(facts):
    steps = Funnel.of("signup", "login", "cancel")
    report = funnel.funnel_conversion(funnel.user_milestones(facts, steps), steps)
    assert report.first().asDict() == {
        "signup_users": 4,
        "login_users": 3,
        "signup_to_login_pct": 75.0,
        "cancel_users": 1,
        "login_to_cancel_pct": 33.33,
    }


def test_lowest_converting_countries_and_extended_conversion_window(published, facts):
    milestones = funnel.user_milestones(facts)
    dim_users = published.tables["dim_users"]
    lowest_df = conversion.conversion_by_country(
        milestones, dim_users, limit=2, ascending=True
    )
    assert [row.country for row in lowest_df.collect()] == ["IN", "US"]
    extended_window_df = conversion.cohort_conversion(milestones, within_days=31)
    assert [row.subscribed_within_31d for row in extended_window_df.collect()] == [1, 2]


def test_custom_retention_days_and_churn_cutoff(published, facts):
    matrix = retention.retention_matrix(
        retention.offsets_from_events(facts), days=[-1], limit=1
    )
    assert rows(matrix) == [(date(2024, 2, 2), 0, 1, None)]
    flags = churn.churn_flags(
        published.tables["user_last_activity"], date(2024, 12, 6), 35
    )
    assert {row.user_id for row in flags.collect() if row.is_churned} == {1, 4, 5}


def test_plan_state_flags_only_the_mismatched_plan(facts):
    mismatches = subscriptions.plan_state(facts).filter("NOT plan_matches")
    plans = mismatches.select("event_id", "plan_type", "derived_plan")
    assert rows(plans) == [(20, "Free", "free")]
