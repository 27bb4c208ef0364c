"""Queries that run a streaming job over archived input and return its stored result.

The feed is replayed in batches. The job stops after each batch and resumes from its checkpoint,
as it does in scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.plans.inputs import cleaned_events, csv_inbox
from cohortflow.sources.datasets import read_event_feed
from cohortflow.sources.feed import replay_deliveries
from cohortflow.sources.scratch import scratch_folder
from cohortflow.streaming.alerts import ChurnAlerts, UnverifiedSignups
from cohortflow.streaming.counts import CohortRetention, FunnelCounts, HourlyEvents
from cohortflow.streaming.ingest import CsvLanding, LiveFacts
from cohortflow.streaming.job import StreamJob
from cohortflow.streaming.sessions import LiveSessions
from cohortflow.streaming.users import SignupConversions, UserState


def stream_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean deliveries and write them to a fact table, deduplicated by event ID."""
    return _replay(LiveFacts(spark, scratch_folder(spark, "live-facts")), data_dir)


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's first and latest timestamps, seeding state from the stored log."""
    job = UserState(spark, scratch_folder(spark, "user-state"))
    job.seed(cleaned_events(spark, data_dir))
    return _replay(job, data_dir)


def stream_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of users reaching each step for the first time."""
    return _replay(
        FunnelCounts(spark, scratch_folder(spark, "funnel-counts")), data_dir
    )


def stream_hourly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events and users per hour and event name, with one day of allowed lateness."""
    return _replay(
        HourlyEvents(spark, scratch_folder(spark, "hourly-events")), data_dir
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream, merging sessions connected by a late event."""
    return _replay(LiveSessions(spark, scratch_folder(spark, "sessions")), data_dir)


def stream_signup_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of users who subscribe within 30 days of signup."""
    return _replay(
        SignupConversions(spark, scratch_folder(spark, "conversions")), data_dir
    )


def stream_unverified_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a reminder for each signup that is not verified within a day."""
    return _replay(
        UnverifiedSignups(spark, scratch_folder(spark, "reminders")), data_dir
    )


def stream_churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a user reaches 30 days of inactivity."""
    return _replay(ChurnAlerts(spark, scratch_folder(spark, "churn-alerts")), data_dir)


def stream_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update day 0, 1, 7 and 30 retention counts for the stored cohorts."""
    job = CohortRetention(spark, scratch_folder(spark, "cohort-retention"))
    job.seed(cleaned_events(spark, data_dir))
    return _replay(job, data_dir)


def _replay(job: StreamJob, data_dir: str) -> DataFrame:
    for stream in replay_deliveries(
        read_event_feed(job.spark, data_dir), f"{job.target}/inbox"
    ):
        job.catch_up(stream)
    return job.result()
