"""Retention projection for recent signup cohorts, based on the history of older cohorts."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame

from cohortflow.functions.times import MONTHLY
from cohortflow.operators.retention import retention_triangle
from cohortflow.sources.datasets import create_small_df

log = logging.getLogger(__name__)

_SCHEMA = (
    "signup_month date, month_number int, active_users bigint, fitted_users double"
)


def retention_projection(events: DataFrame) -> DataFrame:
    """Return observed and fitted monthly active users per cohort, up to the oldest cohort's age.

    Each fitted value is a cohort factor times an age factor, chosen to match the observed totals
    by cohort and by age. ``active_users`` is null for future months. The retention triangle is
    built in Spark and fitted on the driver, as it has only one cell per cohort and month.

    If a cohort is active at ages before any older cohort had activity, the later growth factor is
    infinite. ``fitted_users`` is null for the months that depend on that factor.
    """
    cells = (
        retention_triangle(events, MONTHLY)
        .select("cohort", "age", "active_users")
        .collect()
    )
    counts = {(cohort, age): users for cohort, age, users in cells}
    cohorts = sorted({cell.cohort for cell in cells})
    ages = sorted({cell.age for cell in cells})
    triangle = np.array(
        [[counts.get((cohort, age), np.nan) for age in ages] for cohort in cohorts]
    )
    fitted = proportional_fit(triangle) if cells else triangle
    if np.isinf(fitted).any():
        log.warning("%d months have no finite projection", np.isinf(fitted).sum())
    fitted_or_null = np.where(np.isinf(fitted), None, fitted)
    rows = (
        (cohort, age, counts.get((cohort, age)), fitted_or_null[i, age])
        for i, cohort in enumerate(cohorts)
        for age in ages
    )
    return create_small_df(events.sparkSession, rows, _SCHEMA)


def proportional_fit(triangle: np.ndarray) -> np.ndarray:
    """Return the product of row and column factors that matches the observed marginal totals.

    Each row is observed up to some age and NaN after it. For this shape, iterative proportional
    fitting converges to the chain-ladder estimate: a row's cumulative total grows from one age to
    the next at the pooled rate of all rows observed at that age. Growth from a zero total produces
    infinite cells.
    """
    totals = triangle.cumsum(axis=1)
    n_ages = triangle.shape[1]
    # Each age's incremental count as a share of the cumulative total at that age.
    shares = np.nansum(triangle, axis=0) / np.nansum(totals, axis=0).clip(
        min=np.finfo(float).tiny
    )
    for row in totals:
        last_observed_age = np.count_nonzero(~np.isnan(row)) - 1
        for age in range(last_observed_age, 0, -1):
            row[age - 1] = row[age] * (1 - shares[age])
        for age in range(last_observed_age + 1, n_ages):
            growth_factor = 1 / (1 - shares[age]) if shares[age] < 1 else np.inf
            row[age] = row[age - 1] * growth_factor if row[age - 1] else 0
    return np.where(shares > 0, totals, 0) * shares
