"""The standard reports and the end-to-end job that builds them from CSV exports."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.numbers import percent
from cohortflow.functions.rows import explode_records, named_struct
from cohortflow.jobs.loading import ingest_exports
from cohortflow.jobs.parallel import run_concurrently
from cohortflow.jobs.warehouse import Warehouse
from cohortflow.lifecycle import CHURN_AS_OF, CONVERSION_DAYS, RETENTION_DAYS
from cohortflow.operators import churn, conversion, funnel, retention
from cohortflow.sources.csv_files import CsvInbox
from cohortflow.sources.scratch import materialize_to_parquet


@dataclass(frozen=True)
class PublishedOutputs:
    """The stored tables and reports from one run, keyed by name."""

    tables: dict[str, DataFrame]
    reports: dict[str, DataFrame]
    as_of: date

    def headline(self) -> DataFrame:
        """Return one row with the loaded row count, both funnel KPIs and the overall churn rate."""
        rows_loaded = self.tables["raw_events"].agg(F.count("*"))
        flags = churn.churn_flags(self.tables["user_last_activity"], self.as_of)
        churn_rate = flags.agg(percent(F.sum("is_churned"), F.count("*")))
        return self.reports["kpi_summary"].select(
            rows_loaded.scalar().alias("rows_loaded"),
            "*",
            churn_rate.scalar().alias("churn_rate_pct"),
        )


class StandardReports:
    """The nine funnel, two retention and three churn reports built from the warehouse tables."""

    def __init__(
        self, tables: Mapping[str, DataFrame], as_of: date = CHURN_AS_OF
    ) -> None:
        self.facts = tables["fact_events"]
        self.dim = tables["dim_users"]
        self.cohort = tables["signup_cohort"]
        self.offsets = retention.activity_offsets(self.cohort, tables["daily_activity"])
        self.flags = churn.churn_flags(tables["user_last_activity"], as_of)

    @cached_property
    def milestones(self) -> DataFrame:
        return materialize_to_parquet(funnel.user_milestones(self.facts), "milestones")

    def __getitem__(self, name: str) -> DataFrame:
        return REPORTS[name](self)

    def cohort_rates(self) -> DataFrame:
        """Union the signup cohort reports into one schema, with a row per report and cohort."""

        def rate_struct(
            report: str, cohort_col: str, total_col: str, count_col: str
        ) -> Column:
            return named_struct(
                report=report,
                cohort_date=F.col(cohort_col),
                base_users=F.col(total_col),
                counted_users=F.col(count_col),
                rate_pct=percent(count_col, total_col),
            )

        converted_col = f"subscribed_within_{CONVERSION_DAYS}d"
        rates = {
            "cohort_conversion": [
                rate_struct("conversion", "signup_month", "signed_users", converted_col)
            ],
            "retention_matrix": [
                rate_struct(
                    f"retention_d{n}", "signup_date", "d0_users", f"d{n}_retained"
                )
                for n in RETENTION_DAYS
            ],
            "churn_by_cohort": [
                rate_struct("churn", "signup_month", "total_users", "churned_users")
            ],
        }
        return reduce(
            DataFrame.union,
            (self[name].select(explode_records(rates[name])) for name in rates),
        )


REPORTS: Mapping[str, Callable[[StandardReports], DataFrame]] = {
    "funnel_counts": lambda ctx: funnel.funnel_counts(ctx.milestones),
    "funnel_conversion": lambda ctx: funnel.funnel_conversion(ctx.milestones),
    "funnel_dropoff": lambda ctx: funnel.funnel_dropoff(ctx.milestones),
    "median_step_hours": lambda ctx: funnel.median_step_hours(ctx.milestones),
    "conversion_by_country": lambda ctx: conversion.conversion_by_country(
        ctx.milestones, ctx.dim
    ),
    "conversion_by_device": lambda ctx: conversion.conversion_by_device(
        ctx.milestones, ctx.dim
    ),
    "cohort_conversion": lambda ctx: conversion.cohort_conversion(ctx.milestones),
    "engagement_gap": lambda ctx: funnel.engagement_gap(ctx.facts),
    "kpi_summary": lambda ctx: funnel.kpi_summary(ctx.milestones),
    "retention_matrix": lambda ctx: retention.retention_matrix(ctx.offsets),
    "retention_by_device": lambda ctx: retention.retention_by_device(
        ctx.offsets, ctx.dim
    ),
    "recent_user_status": lambda ctx: churn.recent_user_status(ctx.flags),
    "churn_by_cohort": lambda ctx: churn.churn_by_cohort(ctx.flags, ctx.cohort),
    "churn_by_device": lambda ctx: churn.churn_by_device(ctx.flags, ctx.dim),
}


def publish_reports(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], as_of: date = CHURN_AS_OF
) -> PublishedOutputs:
    """Write each report in ``REPORTS`` to the warehouse table ``reports/<name>``."""
    standard_reports = StandardReports(tables, as_of)
    reports = {name: standard_reports[name] for name in REPORTS}

    def write_report(name: str) -> DataFrame:
        return warehouse.store(
            f"reports/{name}", reports[name], settings=as_of.isoformat()
        )

    return PublishedOutputs(
        dict(tables), run_concurrently(warehouse.spark, reports, write_report), as_of
    )


def csv_to_reports(
    spark: SparkSession,
    inbox: CsvInbox | str,
    target: str,
    as_of: date = CHURN_AS_OF,
    build_id: str | None = None,
) -> PublishedOutputs:
    """Load a folder of CSV exports, build the warehouse at ``target`` and publish all reports.

    The ``load_report`` table records which exports were accepted.
    """
    warehouse = Warehouse(spark, target, build_id)
    inbox = CsvInbox(inbox) if isinstance(inbox, str) else inbox
    warehouse.store(
        "load_report", ingest_exports(inbox, warehouse.table("raw_events"), build_id)
    )
    return publish_reports(warehouse, warehouse.rebuild(), as_of)
