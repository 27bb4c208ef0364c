"""Tests that merges stay correct and shuffle few rows when the feed is too large to broadcast."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from cohortflow.jobs import incremental
from cohortflow.jobs.warehouse import TABLES, Warehouse
from cohortflow.operators.changes import (
    changed_rows,
    computed_changes,
    rows_with_ids,
    summary_changes,
)
from cohortflow.operators.cleaning import stage_events
from cohortflow.operators.skew import BROADCAST_BYTES_SETTING
from cohortflow.plans.loading.queries import upsert_raw_events
from cohortflow.plans.warehouse.queries import merge_warehouse
from cohortflow.sources.datasets import (
    read_event_feed,
    read_raw_events,
    create_small_df,
)
from cohortflow.sources.tables import KeyedTable
from tests.compare import assert_same_rows
from tests.reads import scanned_folders
from tests.samples import at, event, feed_frame, raw_frame

STORED = [event(i, i % 7, "login", at(days=i % 3)) for i in range(0, 400, 2)]
NEW = [event(i, i % 9, "login", at(days=3)) for i in range(1, 500, 2)]
CORRECTED = event(0, 0, "signup", at(days=1))


@pytest.fixture
def data(spark, tmp_path, configure) -> str:
    """Write raw events and a feed with a correction, a redelivery and many interleaved new IDs."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    deliveries = [
        (i, at(days=9), *row) for i, row in enumerate([CORRECTED, STORED[1], *NEW])
    ]
    raw_frame(spark, STORED).write.parquet(f"{tmp_path}/raw_events.parquet")
    feed_frame(spark, deliveries).write.parquet(f"{tmp_path}/event_feed.parquet")
    return str(tmp_path)


def count_shuffles(df, capsys) -> int:
    capsys.readouterr()
    df.explain()
    return len(re.findall(r"\bExchange hashpartitioning", capsys.readouterr().out))


def test_merged_raw_table_is_read_and_labelled_without_shuffle(spark, data, capsys):
    merged = upsert_raw_events(spark, data)
    assert count_shuffles(merged, capsys) == 0
    expected = {"updated": [CORRECTED], "unchanged": STORED[1:], "inserted": NEW}
    assert_same_rows(
        merged, [(*row, label) for label, rows in expected.items() for row in rows]
    )


def test_redelivered_event_lookup_does_not_shuffle_stored_rows(spark, data, capsys):
    redelivered = rows_with_ids(
        read_raw_events(spark, data), read_event_feed(spark, data)
    )
    assert count_shuffles(redelivered, capsys) == 0
    assert_same_rows(redelivered, STORED[:2])


def test_warehouse_merge_joins_only_redelivered_events_and_uses_zstd(
    spark, data, tmp_path, monkeypatch
):
    joined_ids = set()

    def changed_rows_spy(before, after, key):
        if "event_id" in key:
            joined_ids.update(row.event_id for row in after.collect())
        return changed_rows(before, after, key)

    monkeypatch.setattr("cohortflow.operators.changes.changed_rows", changed_rows_spy)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.build(read_raw_events(spark, data))
    merged = warehouse.merge(read_event_feed(spark, data))
    assert joined_ids == {0, 2}
    for name in ("raw_events", "stg_events", "fact_events"):
        assert_same_rows(merged[name], [CORRECTED, *STORED[1:], *NEW])
    for name in TABLES:
        files = (tmp_path / "warehouse" / name).rglob("*.parquet")
        metadata = pq.read_metadata(max(files, key=lambda file: file.stat().st_size))
        assert metadata.row_group(0).column(0).compression == "ZSTD"


def test_merge_looks_up_and_counts_stored_rows_once(spark, tmp_path, monkeypatch):
    stored = [
        event(1, 1, "login", at()),
        event(2, 2, "signup", at()),
        event(3, 3, "ping", at()),
    ]
    # In the fact table, event 2 is deleted and 3 inserted. Event 4 is duplicated; two are invalid.
    events = [stored[0], event(2, 2, "ping", at()), event(3, 3, "login", at())]
    events += [event(4, 1, "login", at(hours=1))] * 2
    events += [event(None, 1, "login", at()), event(5, 1, None, at())]
    feed = feed_frame(spark, [(i, at(days=1), *row) for i, row in enumerate(events)])
    raw_frame(spark, stored).write.parquet(f"{tmp_path}/raw_events.parquet")
    feed.write.parquet(f"{tmp_path}/event_feed.parquet")
    lookup_ids, compared_folders = [], []

    def rows_with_ids_spy(rows, delivered):
        lookup_ids.append({row.event_id for row in delivered.collect()})
        return rows_with_ids(rows, delivered)

    def computed_changes_spy(before, after, key):
        compared_folders.extend(scanned_folders(before))
        return computed_changes(before, after, key)

    monkeypatch.setattr(incremental, "rows_with_ids", rows_with_ids_spy)
    monkeypatch.setattr(incremental, "computed_changes", computed_changes_spy)
    report = merge_warehouse(spark, str(tmp_path))
    assert_same_rows(
        report,
        [
            ("raw_events", 3, 4, 3, 2),
            ("stg_events", 2, 3, 2, 1),
            ("fact_events", 2, 3, 2, 1),
            ("dim_users", 2, 2, 2, 2),
            ("daily_activity", 1, 2, 1, 0),
            ("signup_cohort", 1, 0, 0, 1),
            ("user_last_activity", 1, 2, 1, 0),
        ],
    )
    assert lookup_ids == [{1, 2, 3, 4}, {2, 3}]
    assert not any("/raw_events/" in folder for folder in compared_folders)
    assert (
        sum("/raw_events/00000001-full" in folder for folder in scanned_folders(report))
        == 1
    )


def test_summary_aggregates_added_events_once(spark, data):
    summary = incremental.SUMMARIES["dim_users"]
    events = stage_events(read_raw_events(spark, data))
    event_changes = incremental.compute_event_changes(
        events, read_event_feed(spark, data)
    )
    dim_changes = summary_changes(
        summary, summary.compute(events), events, event_changes
    )
    assert f"{data}/event_feed.parquet" not in scanned_folders(dim_changes)


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_computed_changes_match_full_outer_join(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    schema = "v bigint, k bigint"
    before = create_small_df(
        spark, [(1, 1), (None, 2), (3, 3), (4, 3), (4, 4), (0, None)], schema
    )
    after = create_small_df(
        spark, [(None, 1), (None, 2), (3, 3), (5, 5), (5, 5), (0, None)], schema
    )
    changes = computed_changes(before, after, ["k"])
    expected = changed_rows(before, after, ["k"])
    assert changes.columns == expected.columns
    assert_same_rows(changes, expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_keyed_table_combines_changes_and_upserts(
    spark, tmp_path, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    schema = "k bigint, v bigint"
    table = KeyedTable(spark, str(tmp_path), ["k"])

    def apply_changes(*changes) -> None:
        table.apply(create_small_df(spark, changes, f"{schema}, change_type string"))

    table.replace(create_small_df(spark, [(k, 0) for k in range(1, 6)], schema))
    table.register("mixed")
    assert [part.count() for part in table.read_parts()] == [5, 0]
    apply_changes((7, 1, "inserted"), (8, 1, "inserted"))
    assert [part.count() for part in table.read_parts()] == [5, 2]
    apply_changes(
        (1, None, "deleted"),
        (5, 2, "inserted"),
        (7, 2, "updated"),
        (8, None, "deleted"),
    )
    table.upsert(create_small_df(spark, [(3, 3)], schema))

    unchanged, upserted = KeyedTable(spark, str(tmp_path), ["k"]).read_parts()
    assert_same_rows(unchanged, [(2, 0), (4, 0)])
    assert_same_rows(upserted, [(3, 3), (5, 2), (7, 2)])
    assert_same_rows(spark.newSession().table("mixed"), unchanged.union(upserted))
