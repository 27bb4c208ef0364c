"""Tests for batch jobs: stored output, input validation, failure recovery and idempotency."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from cohortflow.jobs import incremental, loading, reports
from cohortflow.jobs.warehouse import TABLES, StagingReport, Warehouse
from cohortflow.operators.changes import summary_changes
from cohortflow.operators.cleaning import stage_events
from cohortflow.operators.constraints import ConstraintViolation, require_constraints
from cohortflow.operators.dimensions import dim_users
from cohortflow.sources.datasets import read_event_feed, read_raw_events
from cohortflow.sources.tables import Table
from cohortflow.sources.versions import VersionedFolder
from tests.compare import assert_same_rows, run_sql
from tests.samples import at, event, feed_frame, raw_frame
from tests.stops import Stopped, stop_while_writing


@pytest.fixture
def raw(spark, awkward_data):
    return read_raw_events(spark, awkward_data)


@pytest.fixture
def feed(spark, awkward_data):
    return read_event_feed(spark, awkward_data)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def last_written_partitions(spark, table_dir: Path) -> list[str]:
    versions = VersionedFolder(spark, str(table_dir / "days"))
    return sorted(
        p.name for p in Path(versions.path_of(versions.current()[-1])).glob("event_*")
    )


def assert_matches_full_rebuild(warehouse: Warehouse) -> None:
    tables = warehouse.read_all()
    events = stage_events(tables["raw_events"])
    for name in TABLES[1:]:
        summary = incremental.SUMMARIES.get(name)
        assert_same_rows(tables[name], summary.compute(events) if summary else events)


def test_rejected_load_reports_violations_and_leaves_table_unchanged(spark, tmp_path):
    valid_rows = [event(1, 1, "", at(), country=" ")]
    invalid_rows = [event(2, None, "login", at()), *[event(2, 1, "login", None)] * 2]
    table = Table(spark, str(tmp_path))
    assert loading.load_raw_events(raw_frame(spark, valid_rows), table) == 1
    with pytest.raises(ConstraintViolation, match=r"unique\(event_id\): 2") as exc_info:
        loading.load_raw_events(raw_frame(spark, invalid_rows), table)
    assert exc_info.value.violations == {
        ("not_null", "user_id"): 1,
        ("not_null", "event_timestamp"): 2,
        ("unique", "event_id"): 2,
    }
    assert_same_rows(table.read(), valid_rows)


def test_build_validates_input_before_writing(warehouse, raw, tmp_path):
    with pytest.raises(ConstraintViolation):
        warehouse.build(raw.union(raw))
    assert list(tmp_path.iterdir()) == []


def test_interrupted_build_resumes_without_rewriting_completed_tables(
    spark, raw, tmp_path
):
    path = str(tmp_path / "stopped")
    with stop_while_writing("fact_events/index"), pytest.raises(Stopped):
        Warehouse(spark, path, build_id="monday").build(raw)
    assert not Warehouse(spark, path).table("fact_events").exists()

    resumed = Warehouse(spark, path, build_id="monday").build(raw)
    uninterrupted = Warehouse(spark, str(tmp_path / "unbroken")).build(raw)
    for name in TABLES:
        assert_same_rows(resumed[name], uninterrupted[name])
        table_dir = Path(path, "fact_events/days" if name == "fact_events" else name)
        assert len(list(table_dir.glob("*-full-*"))) == (
            2 if name == "fact_events" else 1
        )


def test_staging_and_star_schema_reports_match_stored_tables(spark, warehouse):
    names = ["Signup", "login ", "login", "ping", "login", "login", "login"]
    raw = raw_frame(
        spark, [event(i, i % 2, name, at()) for i, name in enumerate(names)]
    )
    for _ in range(2):
        assert warehouse.stage(raw) == StagingReport(6, 2, ["login", "signup"])
        reports = warehouse.build_star_schema(warehouse.read("stg_events"))
    row_counts = {
        name: (report.rows, len(report.preview)) for name, report in reports.items()
    }
    assert row_counts == {"dim_users": (2, 2), "fact_events": (6, 5)}
    assert_same_rows(warehouse.read("fact_events"), warehouse.read("stg_events"))


def test_accepted_plus_quarantined_rows_equal_deduplicated_feed(spark, feed, tmp_path):
    accepted, rejected = (
        Table(spark, str(tmp_path / name)) for name in ("accepted", "refused")
    )
    for _ in range(2):
        loading.quarantine_deliveries(feed, accepted, rejected)
    assert_same_rows(
        accepted.read().union(rejected.read().drop("reason")), feed.distinct()
    )


def test_batched_upserts_after_interruption_match_single_merge(
    warehouse, raw, feed, awkward_data
):
    table = warehouse.table("raw_events")
    table.replace(raw)
    with stop_while_writing("raw_events"), pytest.raises(Stopped):
        incremental.upsert_raw_events(table, feed)
    assert_same_rows(table.read(), raw)

    for batch_filter in (
        "received_at < DATE '2024-12-01'",
        "received_at >= DATE '2024-12-01'",
    ):
        assert not incremental.upsert_raw_events(
            table, feed.filter(batch_filter)
        ).isEmpty()
    assert incremental.upsert_raw_events(table, feed).isEmpty()
    assert_same_rows(table.read(), run_sql(awkward_data, "FROM merged"))
    require_constraints(table.read())


def test_merge_propagates_to_derived_tables(warehouse, raw, feed, awkward_data):
    warehouse.store("raw_events", raw)
    facts = warehouse.merge(feed)["fact_events"]
    assert_same_rows(facts, run_sql(awkward_data, "FROM merged_staged"))


def test_merge_with_same_build_id_matches_rebuild_and_updates_catalog(
    spark, raw, feed, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), build_id="monday")
    initial_count = warehouse.build(raw)["fact_events"].count()
    warehouse.register("merged_")
    merged = warehouse.merge(feed)
    assert merged["fact_events"].count() > initial_count
    assert_matches_full_rebuild(warehouse)
    for name in ("fact_events", "dim_users"):
        assert_same_rows(spark.newSession().table(f"merged_{name}"), merged[name])


def test_merge_writes_only_changes_and_recovers_from_interruption(
    spark, warehouse, tmp_path
):
    stored = [
        event(i, i % 3, "login" if i > 2 else "signup", at(days=i)) for i in range(9)
    ]
    warehouse.build(raw_frame(spark, stored))
    timestamp_update = feed_frame(
        spark, [(1, at(days=20), *event(8, 2, "login", at(days=5)))]
    )
    warehouse.merge(timestamp_update)
    assert last_written_partitions(spark, tmp_path / "fact_events") == [
        "event_date=2024-01-06"
    ]
    assert warehouse.table("dim_users").read_newest().count() == 1
    assert len(warehouse.table("signup_cohort").versions.current()) == 1
    assert_matches_full_rebuild(warehouse)

    name_update = feed_frame(spark, [(2, at(days=21), *event(0, 0, "ping", at()))])
    with stop_while_writing("signup_cohort"), pytest.raises(Stopped):
        warehouse.merge(name_update)
    with pytest.raises(RuntimeError, match="rebuild"):
        warehouse.read_all()
    warehouse.merge(name_update)
    assert_matches_full_rebuild(warehouse)


def test_reaggregates_only_users_whose_first_or_last_event_was_removed(spark):
    stored = [event(i, i // 3, "login", at(days=i % 3)) for i in range(15)]
    events = stage_events(raw_frame(spark, stored))
    aggregated_ids = set()
    corrections = [event(0, 0, "login", at(days=1)), event(4, 1, "login", at(days=9))]
    changes = incremental.compute_event_changes(events, raw_frame(spark, corrections))

    def dim_users_spy(df):
        aggregated_ids.update(row.event_id for row in df.collect())
        return dim_users(df)

    summary = replace(incremental.SUMMARIES["dim_users"], compute=dim_users_spy)
    assert_same_rows(
        summary_changes(summary, dim_users(events), events, changes).drop(
            "country", "device_type"
        ),
        [(0, "updated", at(days=1), at(days=2)), (1, "updated", at(), at(days=9))],
    )
    assert aggregated_ids == {0, 1, 2, 4}


def test_reports_for_same_build_reflect_churn_as_of_date(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        reports, "REPORTS", {"status": reports.REPORTS["recent_user_status"]}
    )
    warehouse = Warehouse(spark, str(tmp_path), build_id="monday")
    tables = warehouse.build(raw_frame(spark, [event(1, 1, "login", at())]))
    for as_of, churned in [(date(2024, 1, 2), 0), (date(2024, 6, 1), 1)]:
        status = reports.publish_reports(warehouse, tables, as_of).reports["status"]
        assert status.first().is_churned == churned


def test_merged_dimension_matches_full_rebuild(warehouse, raw, feed, awkward_data):
    dim = warehouse.table("dim_users")
    dim.replace(dim_users(stage_events(raw)))
    changes = incremental.merge_dim_users(dim, raw, feed)
    assert {row.change_type for row in changes.collect()} == {
        "inserted",
        "updated",
        "deleted",
    }
    assert incremental.merge_dim_users(dim, raw, feed).isEmpty()
    rebuild_sql = """SELECT user_id, country, device_type, min(event_ts_utc), max(event_ts_utc)
                 FROM merged_staged GROUP BY ALL"""
    assert_same_rows(dim.read(), run_sql(awkward_data, rebuild_sql))


def test_interrupted_backfill_matches_rebuild_after_retry(
    spark, raw, feed, tmp_path, awkward_data
):
    facts = incremental.daily_fact_table(spark, str(tmp_path))
    facts.replace(stage_events(raw))
    with stop_while_writing("index"), pytest.raises(Stopped):
        incremental.backfill_fact_days(facts, feed)
    assert_same_rows(facts.read(), stage_events(raw))

    incremental.backfill_fact_days(facts, feed)
    assert incremental.backfill_fact_days(facts, feed).isEmpty()
    assert_same_rows(facts.read(), run_sql(awkward_data, "FROM merged_staged"))


def test_backfill_rewrites_only_changed_partitions(spark, tmp_path):
    facts = incremental.daily_fact_table(spark, str(tmp_path))
    stored = [event(day, 1, "login", at(days=day)) for day in range(4)]
    facts.replace(stage_events(raw_frame(spark, stored)))
    corrections = [
        event(0, 1, " LOGIN", at(days=0)),
        event(1, 1, "login", at(days=9)),
        event(2, 1, "ping", at(days=2)),
    ]
    feed = feed_frame(
        spark, [(i, at(days=20), *row) for i, row in enumerate(corrections)]
    )
    assert_same_rows(
        incremental.backfill_fact_days(facts, feed),
        [
            (at(days=1).date(), 1, 0),
            (at(days=2).date(), 1, 0),
            (at(days=9).date(), 0, 1),
        ],
    )
    assert last_written_partitions(spark, tmp_path) == ["event_date=2024-01-10"]
