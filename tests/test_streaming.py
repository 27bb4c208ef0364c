"""Test streaming jobs: micro-batch sizes, failure recovery and event-time boundaries."""

from __future__ import annotations

import shutil
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortflow.cli import STREAMS, main
from cohortflow.plans.catalog import sql_definition
from cohortflow.plans.inputs import cleaned_events
from cohortflow.plans.streams import queries
from cohortflow.schemas import EVENT_FEED
from cohortflow.sources import tables
from cohortflow.sources.datasets import read_event_feed
from cohortflow.sources.feed import replay_deliveries, stream_deliveries
from cohortflow.streaming.alerts import ChurnAlerts, UnverifiedSignups
from cohortflow.streaming.counts import CohortRetention, FunnelCounts, HourlyEvents
from cohortflow.streaming.ingest import LiveFacts
from cohortflow.streaming.order import OrderedJob
from cohortflow.streaming.sessions import LiveSessions
from cohortflow.streaming.users import SignupConversions, UserState
from tests.compare import assert_matches_sql, sorted_rows
from tests.samples import TICK, at, event, to_arrow
from tests.stops import stop_while_writing

DAY = timedelta(days=1)

# (job class, query whose SQL defines the expected result, last table written in each batch)
JOBS = [
    (LiveFacts, queries.stream_stage_events, "fact_events"),
    (UserState, queries.stream_user_state, "user_state"),
    (FunnelCounts, queries.stream_funnel_counts, "funnel_counts"),
    (HourlyEvents, queries.stream_hourly_events, "hourly_events"),
    (LiveSessions, queries.stream_sessions, "closed_sessions"),
    (SignupConversions, queries.stream_signup_conversions, "signup_conversions"),
    (UnverifiedSignups, queries.stream_unverified_signups, "signup_reminders"),
    (ChurnAlerts, queries.stream_churn_alerts, "churn_alerts"),
    (CohortRetention, queries.stream_cohort_retention, "cohort_retention"),
]


def inject_failure_after_write(job):
    """Make a job fail after writing a batch but before committing it to the checkpoint."""
    write_batch = job.write_batch

    def write_then_fail(batch, label):
        write_batch(batch, label)
        raise RuntimeError("Stopped")

    job.write_batch = write_then_fail
    return job


@pytest.mark.parametrize(("job_type", "query", "last_table"), JOBS)
def test_failures_and_compaction_do_not_change_results(
    spark, awkward_data, tmp_path, monkeypatch, job_type, query, last_table
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 1)

    def restart():
        job = job_type(spark, str(tmp_path / "target"))
        if hasattr(job, "seed"):
            job.seed(cleaned_events(spark, awkward_data))
        return job

    feed = read_event_feed(spark, awkward_data)
    for index, stream in enumerate(
        replay_deliveries(feed, str(tmp_path / "inbox"), min_waves=3)
    ):
        if index == 1:
            with pytest.raises(StreamingQueryException, match="Stop"):
                with stop_while_writing(last_table):
                    restart().catch_up(stream)
            with pytest.raises(StreamingQueryException, match="Stop"):
                inject_failure_after_write(restart()).catch_up(stream)
        restart().catch_up(stream)
    assert_matches_sql(restart().result(), sql_definition(query), awkward_data)


@pytest.mark.parametrize(
    ("job_type", "query"), [job[:2] for job in JOBS if issubclass(job[0], OrderedJob)]
)
def test_parallel_write_is_accepted_as_one_batch_and_rejected_when_split(
    spark, awkward_data, tmp_path, job_type, query
):
    input_dir, unsplit_dir, split_dir = (
        str(tmp_path / name) for name in ("inbox", "whole", "cut")
    )
    read_event_feed(spark, awkward_data).repartition(3).write.parquet(
        f"{input_dir}/monday"
    )
    name = next(
        name for name, registered_type in STREAMS.items() if registered_type is job_type
    )
    main(["stream", name, input_dir, unsplit_dir])
    assert_matches_sql(
        job_type(spark, unsplit_dir).result(), sql_definition(query), awkward_data
    )
    with pytest.raises(StreamingQueryException, match="DeliveriesOutOfOrder"):
        main(["stream", name, input_dir, split_dir, "--files-per-batch", "2"])


class BatchFeeder:
    """Feed events to a streaming job one micro-batch at a time."""

    def __init__(self, spark, base_dir: Path, job_type) -> None:
        self.job = job_type(spark, str(base_dir / "target"))
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir()
        self.stream = stream_deliveries(spark, str(self.inbox))
        self.delivered = 0

    def land(self, received_at, *events) -> None:
        deliveries = [
            (self.delivered + i, received_at, *row) for i, row in enumerate(events)
        ]
        self.delivered += len(events)
        staging_file = self.inbox / "_landing"
        pq.write_table(to_arrow(deliveries, EVENT_FEED), staging_file)
        staging_file.rename(self.inbox / f"{self.delivered}.parquet")

    def deliver(self, received_at, *events) -> list[tuple]:
        self.land(received_at, *events)
        self.job.catch_up(self.stream)
        return sorted_rows(self.job.result())

    def repeat_first_file(self) -> list[tuple]:
        first_file = min(self.inbox.iterdir(), key=lambda file: int(file.stem))
        shutil.copy(first_file, self.inbox / "again.parquet")
        self.job.catch_up(self.stream)
        return sorted_rows(self.job.result())


NULL_EVENT = (None,) * 7


def test_churn_alert_waits_for_late_events_and_fires_without_new_user_activity(
    spark, tmp_path
):
    feeder = BatchFeeder(spark, tmp_path, ChurnAlerts)
    assert (
        feeder.deliver(at(), event(1, 1, "login", at()), event(2, 2, "login", at()))
        == []
    )
    assert feeder.deliver(at(days=32) - TICK, NULL_EVENT) == []
    assert (
        feeder.deliver(at(days=32) - TICK, event(3, 2, "login", at(days=31) - TICK))
        == []
    )
    assert feeder.deliver(at(days=32), NULL_EVENT) == [
        (1, at().date(), at(days=30).date())
    ]


def test_reminder_is_emitted_once_and_only_after_allowed_lateness(spark, tmp_path):
    feeder = BatchFeeder(spark, tmp_path, UnverifiedSignups)
    signups = [event(user, user, "signup", at(hours=9)) for user in (1, 2)]
    deadline = at(hours=9) + DAY
    assert (
        feeder.deliver(at(hours=9), *signups, event(3, 1, "verify_email", at(hours=8)))
        == []
    )
    assert (
        feeder.deliver(deadline + DAY, event(4, 1, "verify_email", deadline + TICK))
        == []
    )
    assert feeder.deliver(deadline + DAY, event(5, 2, "verify_email", deadline)) == []
    assert feeder.deliver(deadline + DAY + TICK, NULL_EVENT) == [
        (1, at(hours=9), deadline)
    ]
    # Redeliver the first file long after the results for its signups were finalized.
    assert feeder.repeat_first_file() == [(1, at(hours=9), deadline)]


def test_late_event_merges_two_sessions(spark, tmp_path):
    feeder = BatchFeeder(spark, tmp_path, LiveSessions)
    lateness_cutoff = at(minutes=30) + DAY
    initial_events = [event(1, 1, "login", at()), event(2, 1, "login", at(hours=1))]
    assert len(feeder.deliver(at(hours=1), *initial_events)) == 2
    assert (
        len(feeder.deliver(lateness_cutoff, event(3, 2, "login", lateness_cutoff))) == 3
    )
    assert len(feeder.deliver(lateness_cutoff, NULL_EVENT)) == 3
    # Send a correction for event 1, which is counted only once in the merged session.
    merged = feeder.deliver(lateness_cutoff, event(1, 1, "login", at(minutes=30)))
    assert merged == [
        (1, at(), at(hours=1), 2),
        (2, lateness_cutoff, lateness_cutoff, 1),
    ]


def test_each_batch_persists_open_sessions_and_redelivery_is_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 1)
    feeder = BatchFeeder(spark, tmp_path, LiveSessions)
    for day in (0, 2, 4):
        feeder.land(at(days=day), event(day, 1, "login", at(days=day)))
        feeder.job.catch_up(feeder.stream)
    sessions = [(1, at(days=day), at(days=day), 1) for day in (0, 2, 4)]
    assert sorted_rows(feeder.job.open.read()) == sessions[1:]
    assert feeder.repeat_first_file() == sessions


def test_sessions_batch_reads_source_twice_and_stored_events_once(spark, tmp_path):
    feeder = BatchFeeder(spark, tmp_path, LiveSessions)
    feeder.job.events.read = mock.Mock(wraps=feeder.job.events.read)
    feeder.land(at(), event(1, 1, "login", at()))
    query = feeder.job.start(feeder.stream)
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 2
    assert feeder.job.events.read.call_count == 1


def test_long_session_stays_open_and_invalid_rows_are_ignored(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 1)
    feeder = BatchFeeder(spark, tmp_path, LiveSessions)
    logins = [event(i, 1, "login", at(minutes=25 * i)) for i in range(90)]
    invalid = [
        event(None, 2, "login", at(minutes=9)),
        event(91, None, "login", at()),
        NULL_EVENT,
    ]
    invalid += [
        event(92, 2, None, at()),
        event(93, 2, "ping", at()),
        event(94, 2, "login", None),
    ]
    feeder.land(
        at(hours=19), *logins[:45], *[event(90, 2, "login", at())] * 2, *invalid
    )
    feeder.deliver(at(hours=38), *logins[45:])
    # A correction for event 0 and the new event 95 both fall in the middle of the session.
    late_events = [event(i, 1, "login", at(hours=20, minutes=1)) for i in (0, 95)]
    sessions = [(1, at(), at(minutes=25 * 89), 91), (2, at(), at(), 1)]
    assert feeder.deliver(at(hours=39), *late_events) == sessions
    assert sorted_rows(feeder.job.closed.read()) == sessions[1:]
    assert feeder.repeat_first_file() == sessions


def test_earlier_signup_retracts_conversion(spark, tmp_path):
    feeder = BatchFeeder(
        spark, tmp_path, lambda *args: SignupConversions(*args, within_days=0)
    )
    events = [event(1, 1, "signup", at(hours=5)), event(2, 1, "subscribe", at(hours=4))]
    assert feeder.deliver(at(hours=5), *events) == [(1, at(hours=5), at(hours=4), -1.0)]
    assert feeder.deliver(at(hours=6), event(3, 1, "signup", at(hours=3))) == []


def test_running_job_reassigns_user_to_earliest_event_date(spark, tmp_path):
    feeder = BatchFeeder(spark, tmp_path, FunnelCounts)
    query = feeder.job.start(feeder.stream, every="100 milliseconds")
    try:
        for day, expected_day in [(5, 5), (7, 5), (3, 3), (1, 1)]:
            feeder.land(at(days=9), event(day, 1, "signup", at(days=day)))
            query.processAllAvailable()
            expected = [("signup", at(days=expected_day).date(), 1, 1)]
            assert sorted_rows(feeder.job.result()) == expected
    finally:
        query.stop()
    operators = spark.read.format("state-metadata").load(feeder.job.checkpoint_path)
    state = spark.read.format("statestore").load(feeder.job.checkpoint_path)
    assert (operators.count(), state.count()) == (1, 1)


def test_hourly_state_is_evicted_after_one_day(spark, tmp_path):
    feeder = BatchFeeder(spark, tmp_path, HourlyEvents)
    for day in (0, 2, 4, 6):
        counts = feeder.deliver(at(days=day), event(day, 1, "login", at(days=day)))
    assert len(counts) == 4
    # The watermark lags by one batch, so the last two batches each keep an event and a user key.
    assert spark.read.format("statestore").load(feeder.job.checkpoint_path).count() == 4


def test_job_preserves_spark_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    BatchFeeder(spark, tmp_path, LiveFacts).deliver(at(), event(1, 1, "login", at()))
    assert spark.conf.getAll == original_conf
