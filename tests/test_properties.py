"""Property-based tests for invariants that must hold for any event log."""

from __future__ import annotations

from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.lifecycle import LIFECYCLE_EVENTS
from cohortflow.operators import (
    churn,
    cleaning,
    conversion,
    dimensions,
    funnel,
    retention,
)
from tests.compare import assert_same_rows, rows
from tests.samples import START, at, event, events_frame, raw_frame

ACTIONS = st.lists(
    st.tuples(
        st.integers(0, 3),
        st.sampled_from(LIFECYCLE_EVENTS),
        st.builds(
            at,
            days=st.sampled_from([0, 1, 7, 30, 31, 320]),
            minutes=st.integers(-1, 90),
        ),
        st.sampled_from(["web", "ios"]),
        st.sampled_from(["US", "IN"]),
    ),
    min_size=15,
    max_size=60,
)
few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


@few_examples
@given(ACTIONS)
def test_reports_are_invariant_to_order_partitioning_and_duplicates(spark, actions):
    original = events_frame(spark, actions)
    with_duplicates = events_frame(spark, actions[::-1] + actions[::2]).repartition(3)
    for report in (
        funnel.funnel_overview,
        retention.offsets_from_events,
        churn.churn_history,
    ):
        assert_same_rows(report(original), report(with_duplicates))


@few_examples
@given(ACTIONS)
def test_single_pass_reports_match_reports_from_stored_tables(spark, actions):
    events = events_frame(spark, actions)
    dim = dimensions.dim_users(events)
    facts = dimensions.user_facts(events, by=["country", "device_type"])
    cohort = retention.signup_cohort(events)
    activity = retention.daily_activity(events)
    offsets = retention.activity_offsets(cohort, activity)
    assert_same_rows(
        conversion.conversion_by_country(facts),
        conversion.conversion_by_country(funnel.user_milestones(events), dim),
    )
    assert_same_rows(
        churn.churn_by_device(churn.churn_flags(facts)),
        churn.churn_by_device(churn.churn_flags(churn.user_last_activity(events)), dim),
    )
    assert_same_rows(
        retention.segment_retention_from_events(events, "country"),
        retention.retention_by_segment(offsets, dim, "country"),
    )


@few_examples
@given(ACTIONS, st.integers(0, 400), st.integers(0, 60))
def test_churn_never_decreases_with_later_as_of_date(spark, actions, days, extra_days):
    activity = churn.user_last_activity(events_frame(spark, actions))
    dates = (START.date() + timedelta(days=n) for n in (days, days + extra_days))
    early, late = (
        set(rows(churn.churn_flags(activity, d).filter("is_churned = 1")))
        for d in dates
    )
    assert early <= late


@few_examples
@given(st.lists(st.text(" \tAaßİΣé "), min_size=10))
def test_normalize_events_is_idempotent(spark, texts):
    raw = raw_frame(spark, [event(i, 1, t, at(), t, t, t) for i, t in enumerate(texts)])
    normalized = cleaning.normalize_events(raw)
    trimmed = [text.strip(" ") for text in texts]
    assert rows(normalized.select("event_name", "country", "plan_type")) == [
        (text.lower(), text.upper(), text or None) for text in trimmed
    ]
    assert_same_rows(cleaning.normalize_events(normalized), normalized)
