"""Tests for models: brute-force references, held-out accuracy and known synthetic effects."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.models import (
    anomalies,
    change,
    churn_risk,
    conversion,
    effects,
    forecast,
    segments,
)
from cohortflow.models.attribution import subscribe_attribution
from cohortflow.models.projection import proportional_fit, retention_projection
from cohortflow.plans.inputs import cleaned_events
from cohortflow.plans.models import queries
from tests.compare import assert_same_rows, rows, run_sql, sorted_rows
from tests.samples import at, events_frame

FIRST_DAY_SQL = """
    SELECT s.user_id, s.signup_date, s.converted::INTEGER AS converted,
           f.device_type IN ('android', 'ios') AS mobile, list(e.event_name) AS names
    FROM signups s
    JOIN firsts f ON f.user_id = s.user_id AND f.event_name = 'signup'
    JOIN milestones m ON m.user_id = s.user_id
    JOIN staged e ON e.user_id = s.user_id
     AND e.event_ts_utc BETWEEN s.signup_time AND s.signup_time + INTERVAL 24 HOUR
    WHERE (subscribe_time <= s.signup_time + INTERVAL 24 HOUR) IS NOT TRUE
    GROUP BY ALL"""
ONBOARDING = ("verify_email", "login", "start_trial", "feature_use")
THROUGH_OCTOBER = "event_ts_utc < DATE '2024-11-01'"


@pytest.fixture(params=["awkward_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def auc(labels, scores) -> float:
    labels = np.array(labels, bool)
    scores = np.array(scores, float)
    return float((np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2)


def assert_beats_baseline(result) -> None:
    _, baseline, labels, scores = zip(*rows(result.scores), strict=True)
    assert 100 <= sum(labels) <= len(labels) - 100
    assert 0 <= min(scores) and max(scores) <= 1
    assert result.model_auc == pytest.approx(auc(labels, scores))
    assert result.baseline_auc == pytest.approx(auc(labels, baseline))
    assert result.model_auc >= result.baseline_auc - 0.01
    assert abs(np.mean(scores) - np.mean(labels)) <= 0.1


def test_attribution_matches_markov_chain_iteration(spark, data_dir):
    journeys_sql = """SELECT list(event_name ORDER BY event_ts_utc, event_id)
                  FROM staged GROUP BY user_id"""
    transitions = Counter()
    for (names,) in run_sql(data_dir, journeys_sql):
        path = (
            names[: names.index("subscribe") + 1]
            if "subscribe" in names
            else [*names, "exit"]
        )
        transitions.update(pairwise(["start", *path]))
    visits = Counter(state for state, _ in transitions.elements())

    def solve_probs(removed=None):
        probs = Counter()
        for _ in range(3_000):
            previous, probs = probs, Counter(subscribe=1.0)
            for (source, target), count in transitions.items():
                probs[source] += (
                    count / visits[source] * previous[target] * (source != removed)
                )
        return probs

    expected = [
        (s, n, solve_probs()[s], solve_probs(removed=s)["start"])
        for s, n in visits.items()
    ]
    assert_same_rows(queries.subscribe_attribution(spark, data_dir), expected)


def test_attribution_is_exactly_zero_when_subscribe_is_unreachable(spark):
    actions = [
        (1, "signup", at()),
        (1, "subscribe", at()),
        (2, "login", at()),
        (2, "login", at()),
    ]
    assert sorted_rows(subscribe_attribution(events_frame(spark, actions))) == [
        ("login", 2, 0.0, 0.5),
        ("signup", 1, 1.0, 0.0),
        ("start", 2, 0.5, 0.0),
    ]


def test_projection_reproduces_observed_totals(spark, data_dir):
    result = queries.retention_projection(spark, data_dir)
    observed_sql = """SELECT signup_month, date_diff('month', signup_month, activity_date) AS age,
                         count(DISTINCT user_id)
                  FROM signups JOIN active_days USING (user_id) WHERE age >= 0 GROUP BY ALL"""
    active = result.where("active_users > 0").drop("fitted_users")
    assert_same_rows(active, run_sql(data_dir, observed_sql))

    table = result.toPandas().pivot(index="signup_month", columns="month_number")
    actual = table["active_users"].to_numpy(float)
    fitted = table["fitted_users"].to_numpy(float)
    months = [12 * month.year + month.month for month in table.index]
    assert np.isnan(actual).sum(axis=1).tolist() == [
        month - months[0] for month in months
    ]
    assert np.linalg.matrix_rank(fitted) == 1
    for axis in (0, 1):
        assert np.nansum(fitted - actual, axis) == pytest.approx(0, abs=1e-8)


def test_projection_extrapolates_proportional_triangle():
    triangle = np.array([[10, 5, 2, 0], [0, 0, 0, np.nan], [30, 15, np.nan, np.nan]])
    expected = [[10, 5, 2, 0], [0, 0, 0, 0], [30, 15, 6, 0]]
    assert proportional_fit(triangle) == pytest.approx(np.array(expected))


def test_projection_matches_iterative_proportional_fitting():
    rng = np.random.default_rng(1)
    observed = np.arange(6) < np.array([6, 5, 3, 2, 1])[:, None]
    counts = rng.integers(1, 50, (5, 6)) * observed * [1, 1, 0, 1, 1, 1]
    age_factors = np.ones(6)
    for _ in range(2000):
        cohort_factors = counts.sum(axis=1) / (observed @ age_factors)
        age_factors = counts.sum(axis=0) / (cohort_factors @ observed)
    fitted = proportional_fit(np.where(observed, counts, np.nan))
    assert fitted == pytest.approx(np.outer(cohort_factors, age_factors))


def test_projection_is_null_when_fit_diverges(spark):
    initially_idle = [("signup", at()), ("login", at(days=40))]
    initially_active = [("signup", at(days=40)), ("login", at(days=41))]
    actions = [
        (u, *a)
        for u in range(8)
        for a in (initially_idle if u < 5 else initially_active)
    ]
    result = sorted_rows(retention_projection(events_frame(spark, actions)))
    assert [row[2:] for row in result] == [(0, 0), (5, 5), (3, 3), (None, None)]


def test_conversion_coefficients_match_newton_solution(spark, data_dir):
    users = run_sql(data_dir, FIRST_DAY_SQL)
    x = np.array(
        [[1, mobile, *(n in names for n in ONBOARDING)] for *_, mobile, names in users]
    )
    y = np.array([user[2] for user in users])
    penalty = np.diag([0.0] + [1.0] * 5)
    beta = np.zeros(6)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ beta
        )

    terms, counts, coefs = zip(
        *rows(queries.conversion_drivers(spark, data_dir)), strict=True
    )
    assert terms == ("intercept", "mobile", *ONBOARDING)
    assert list(counts) == x.sum(axis=0).tolist()
    assert coefs == pytest.approx(beta, abs=0.002)


def test_conversion_coefficients_require_both_classes(spark):
    events = events_frame(spark, [(user, "signup", at()) for user in range(5)])
    assert conversion.conversion_drivers(events).collect() == []


def test_propensity_scores_eligible_users(spark, awkward_data):
    users = run_sql(awkward_data, FIRST_DAY_SQL)
    result = conversion.conversion_propensity(cleaned_events(spark, awkward_data))
    expected = [
        (user, sum(name in ONBOARDING for name in names), converted)
        for user, signup_date, converted, _, names in users
        if signup_date >= date(2024, 10, 1)
    ]
    assert_same_rows(result.scores.drop("conversion_score"), expected)
    assert result.model.examples == sum(user[1] < date(2024, 9, 1) for user in users)


def test_churn_risk_scores_eligible_users_without_data_leakage(spark, awkward_data):
    expected_sql = """
        SELECT user_id, min(ago) FILTER (ago BETWEEN 0 AND 29) AS days_inactive,
               (count(*) FILTER (ago BETWEEN -30 AND -1) = 0)::INTEGER
        FROM (SELECT user_id, DATE '2024-10-31' - activity_date AS ago FROM active_days)
        GROUP BY user_id HAVING days_inactive IS NOT NULL"""
    events = cleaned_events(spark, awkward_data)
    scores = churn_risk.churn_prediction(events).scores
    assert_same_rows(scores.drop("churn_score"), run_sql(awkward_data, expected_sql))
    scores_at_cutoff = churn_risk.churn_prediction(events.where(THROUGH_OCTOBER)).scores
    assert_same_rows(scores.drop("churned"), scores_at_cutoff.drop("churned"))


@pytest.mark.parametrize("data", ["medium_data", "large_data"])
@pytest.mark.parametrize(
    "model", [conversion.conversion_propensity, churn_risk.churn_prediction]
)
def test_held_out_accuracy(request, spark, model, data):
    assert_beats_baseline(model(cleaned_events(spark, request.getfixturevalue(data))))


@pytest.mark.parametrize("data", ["small_data", "medium_data", "large_data"])
def test_segments_have_exact_counts_and_form_compact_clusters(request, spark, data):
    data_dir = request.getfixturevalue(data)
    result = queries.behaviour_segments(spark, data_dir)
    counts_sql = """SELECT user_id, count(*) FILTER (event_name = 'login'),
                       count(*) FILTER (event_name = 'feature_use'),
                       count(DISTINCT event_ts_utc::DATE)
                FROM activity GROUP BY user_id"""
    assert_same_rows(result.drop("segment"), run_sql(data_dir, counts_sql))

    table = np.array(rows(result.drop("user_id")))
    log_counts = np.log1p(table[:, :3])
    labels = table[:, 3]
    points = (log_counts - log_counts.mean(axis=0)) / log_counts.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == s].mean(axis=0) for s in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2
    assert np.all(np.diff(centroids.sum(axis=1)) > 0)


def test_identical_users_share_one_segment(spark):
    events = events_frame(spark, [(user, "login", at()) for user in range(7)])
    assert {row.segment for row in segments.behaviour_segments(events).collect()} == {0}


@pytest.mark.parametrize("data", ["small_data", "medium_data", "large_data"])
def test_forecast_mae_is_within_tolerance_of_baseline(request, spark, data):
    data_dir = request.getfixturevalue(data)
    sql = "SELECT (country, event_ts_utc::DATE), count(DISTINCT user_id) FROM activity GROUP BY 1"
    counts = Counter(dict(run_sql(data_dir, sql)))
    october = [date(2024, 10, day) for day in range(4, 32)]
    weekdays = {n: [day for day in october if day.weekday() == n] for n in range(7)}
    expected = [
        (c, day, counts[c, day], sum(counts[c, d] for d in weekdays[day.weekday()]) / 4)
        for c in {country for country, day in counts if day <= october[-1]}
        for day in (date(2024, 11, n) for n in range(1, 31))
    ]
    result = rows(queries.active_users_forecast(spark, data_dir))
    assert_same_rows([row[:4] for row in result], expected)
    actual, baseline, predicted = np.array([row[2:] for row in result]).T
    assert predicted.min() >= 0
    assert (
        np.abs(predicted - actual).mean()
        <= 1.25 * np.abs(baseline - actual).mean() + 0.1
    )


def test_forecast_has_no_data_leakage(spark, awkward_data):
    events = cleaned_events(spark, awkward_data)
    full, at_cutoff = map(
        forecast.active_users_forecast, (events, events.where(THROUGH_OCTOBER))
    )
    assert_same_rows(full.drop("actual_users"), at_cutoff.drop("actual_users"))


def test_forecast_trains_on_full_history(spark):
    def run_forecast(days) -> list[tuple]:
        logins = [
            (user, "login", at(days=day)) for day in days for user in range(1 + day % 7)
        ]
        return sorted_rows(forecast.active_users_forecast(events_frame(spark, logins)))

    full = run_forecast(range(335))
    with_gap = run_forecast([*range(100), *range(200, 335)])
    assert all(row[4] == pytest.approx(row[2], abs=0.5) for row in full)
    assert all(a[4] != pytest.approx(b[4], rel=1e-7) for a, b in zip(full, with_gap))


def test_flags_only_injected_anomalous_accounts(spark):
    rng = random.Random(2)
    normal = [
        (
            user,
            "login" if n else "signup",
            at(days=rng.randrange(60), hours=rng.randrange(8, 22)),
        )
        for user in range(1_000)
        for n in range(math.ceil(rng.expovariate(0.1)))
    ]
    traveller = [(5, "login", at(days=n // 2), "web", "AB"[n % 2]) for n in range(30)]
    crawler = [(-1, "landing_page", at(hours=n)) for n in range(400)]
    shared = [(-2, "signup", at(hours=5 * n), "web", "ABC"[n % 3]) for n in range(200)]
    result = anomalies.detect_anomalous_accounts(
        events_frame(spark, normal + traveller + crawler + shared)
    )
    assert dict(rows(result.select("user_id", "account_type"))) == {
        -2: "shared",
        -1: "automated",
    }


def test_effects_adjust_for_device_confounder(spark):
    """Web users verify and convert more often. Only the trial step has a causal effect (+20 pp)."""
    rng, actions = random.Random(4), []
    for user in range(12_000):
        device = rng.choice(["web", "ios"])
        start = at(days=rng.randrange(200))
        web_lift = 0.5 * (device == "web")
        verified = rng.random() < 0.25 + web_lift
        trialled = rng.random() < 0.2 + web_lift
        converted = rng.random() < 0.1 + web_lift + 0.2 * trialled
        journey = [
            ("signup", True, 0),
            ("verify_email", verified, 1),
            ("start_trial", trialled, 2),
        ]
        for name, occurred, hours in [*journey, ("subscribe", converted, 100)]:
            if occurred:
                actions.append((user, name, start + timedelta(hours=hours), device))

    result = effects.onboarding_step_effects(events_frame(spark, actions))
    by_step = {row.step: row for row in result.where("outcome = 'converted'").collect()}
    for step, true_effect in {"quick_verification": 0, "early_trial": 20}.items():
        row = by_step[step]
        assert row.raw_difference_pp > true_effect + 15
        assert row.effect_pp == pytest.approx(true_effect, abs=3)
        assert 1 < row.effect_high_pp - row.effect_low_pp < 6


def test_effects_adjust_for_every_country(spark):
    """Users in 30 of 60 countries verify and convert more, but verifying has no causal effect."""
    rng, actions = random.Random(5), []
    for user in range(12_000):
        country = rng.randrange(60)
        start = at(days=rng.randrange(200))
        base_rate = 0.2 + 0.5 * (country % 2)
        journey = [
            ("signup", 1, 0),
            ("verify_email", base_rate, 1),
            ("subscribe", base_rate, 99),
        ]
        for name, probability, hours in journey:
            if rng.random() < probability:
                actions.append(
                    (user, name, start + timedelta(hours=hours), "web", f"C{country}")
                )

    result = effects.onboarding_step_effects(events_frame(spark, actions))
    row = result.where("step = 'quick_verification' AND outcome = 'converted'").first()
    assert row.raw_difference_pp > 20 and row.effect_low_pp < 0 < row.effect_high_pp


def test_conversion_drop_is_attributed_to_affected_segment(spark):
    rng, actions = random.Random(6), []
    for user in range(12_000):
        segment = rng.choice(["web", "ios", "android"]), rng.choice(["US", "IN", "BR"])
        is_after = rng.random() < 0.5
        start = datetime(2024, 9 if is_after else 6, 1)
        actions.append((user, "signup", start, *segment))
        if rng.random() < (0.05 if is_after and segment == ("ios", "BR") else 0.4):
            actions.append((user, "subscribe", start + timedelta(days=3), *segment))
    events = events_frame(spark, actions)

    ranking = change.explain_conversion_change(events).collect()
    top_row = ranking[0]
    assert (top_row.segment_rank, top_row.segment) == (
        1,
        "country=BR & device_type=ios",
    )
    assert top_row.significant and top_row.rate_effect_pp == pytest.approx(
        -35 / 9, abs=0.7
    )
    assert not any("first_day" in row.segment for row in ranking)
    unaffected = change.explain_conversion_change(
        events.where(F.col("country") != "BR")
    )
    assert not any(row.significant for row in unaffected.collect())
