"""Test table storage: atomic writes, idempotency labels, upserts and date partitions."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortflow.sources import scratch, tables
from cohortflow.sources.daily_table import DailyTable
from cohortflow.sources.datasets import create_small_df
from cohortflow.sources.tables import KeyedTable, RollupTable, Table, replace_table
from cohortflow.sources.versions import VersionedFolder
from tests.compare import rows, sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *values: create_small_df(spark, values, "k bigint, v bigint")


def test_replace_and_append(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    table.replace(pairs((1, 1)))
    snapshot_df = table.read()
    table.replace(table.read().withColumn("v", F.col("v") + 1))
    table.append(pairs((2, 2)))
    assert sorted_rows(Table(spark.newSession(), str(tmp_path)).read()) == [
        (1, 2),
        (2, 2),
    ]
    assert rows(snapshot_df) == [(1, 1)]
    assert [Path(path).name[:13] for path in table.superseded()] == ["00000001-full"]


def test_reading_missing_table_raises_unless_schema_is_declared(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "t")).read()
    assert Table(spark, str(tmp_path / "t"), "k int").read().collect() == []


def test_failed_write_preserves_existing_rows(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    table.replace(pairs((1, 1)))

    def write_then_fail(path: str) -> None:
        pairs((9, 9)).write.parquet(path)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        table.versions.commit(write_then_fail, full=True, label="nightly")
    assert rows(table.read()) == [(1, 1)]
    assert rows(table.replace(pairs((2, 2)), "nightly")) == [(2, 2)]


def test_labelled_append_is_idempotent_and_rejects_path_traversal(
    spark, tmp_path, pairs
):
    table = Table(spark, str(tmp_path))
    table.append(pairs((1, 1)), "batch-0")
    table.compact()
    assert rows(table.append(pairs((5, 5)), "batch-0")) == [(1, 1)]
    assert rows(table.read()) == [(1, 1)]
    with pytest.raises(ValueError, match="label"):
        table.append(pairs(), "../elsewhere")


def test_labelled_replace_is_reapplied_only_after_another_replace(
    spark, tmp_path, pairs
):
    table = Table(spark, str(tmp_path))
    table.replace(pairs((1, 1)), "monday")
    assert rows(table.replace(pairs((9, 9)), "monday")) == [(1, 1)]
    table.replace(pairs((2, 2)), "tuesday")
    table.replace(pairs((1, 1)), "monday")
    assert rows(table.read()) == [(1, 1)]


def test_append_enforces_table_schema(spark, tmp_path, pairs):
    Table(spark, str(tmp_path)).replace(pairs((1, 10)))
    table = Table(spark, str(tmp_path))
    table.append(pairs((2, 20)).select("v", "k"))
    for invalid_df in (pairs().drop("v"), pairs().withColumn("v", F.lit("text"))):
        with pytest.raises(ValueError, match="bigint"):
            table.append(invalid_df)
    assert sorted_rows(table.read()) == [(1, 10), (2, 20)]


def test_replace_preserves_unrelated_files(spark, tmp_path, pairs):
    (tmp_path / "notes.txt").write_text("keep me")
    for _ in range(2):
        Table(spark, str(tmp_path)).replace(pairs((1, 1)))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("compact_after", [2, 50])
@pytest.mark.parametrize("first_write", ["replace", "upsert"])
def test_upserts_and_deletes(
    spark, tmp_path, pairs, monkeypatch, compact_after, first_write
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", compact_after)
    table = KeyedTable(spark, str(tmp_path), ["k"])
    getattr(table, first_write)(pairs((1, 1), (2, 2), (3, 3)))
    table.upsert(pairs((1, -1), (2, -1), (4, None)), delete_when=F.col("v") < 0)
    table.upsert(pairs((2, 20)))
    reopened = KeyedTable(spark, str(tmp_path), ["k"])
    assert sorted_rows(reopened.read()) == [(2, 20), (3, 3), (4, None)]
    assert len(table.versions.current()) <= compact_after


@pytest.mark.parametrize("compact_after", [1, 50])
def test_rollups_merge_each_label_once(
    spark, tmp_path, pairs, monkeypatch, compact_after
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", compact_after)
    table = RollupTable(spark, str(tmp_path), ["k"], {"v": "sum"})
    for label in ("a", "b", "b", "c"):
        table.upsert(pairs((1, 1), (ord(label), 5)), label)
    assert sorted_rows(table.read()) == [(1, 3), (97, 5), (98, 5), (99, 5)]


def test_replace_days_overwrites_adds_and_clears_only_target_partitions(
    spark, tmp_path
):
    schema = "v int, event_date date"
    days = [date(2024, 1, n) for n in (1, 2, 3, 4)]
    table = DailyTable(spark, str(tmp_path), schema, F.col("event_date"))
    table.replace(
        create_small_df(spark, [(0, days[0]), (1, days[1]), (2, days[2])], schema)
    )
    updates_df = create_small_df(
        spark, [(9, days[0]), (9, days[1]), (9, days[3])], schema
    )
    table.replace_days(updates_df, days[1:])

    reopened = DailyTable(spark, str(tmp_path), schema, F.col("event_date"))
    assert sorted_rows(reopened.read()) == [(0, days[0]), (9, days[1]), (9, days[3])]
    assert rows(reopened.read(days[1:3])) == [(9, days[1])]
    assert len(list(Path(tmp_path).rglob("event_date=2024-01-01"))) == 1
    assert [Path(path).parent.name for path in reopened.superseded()] == ["index"]


def test_compaction_bounds_file_count_without_rewriting_base_version(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 20)
    table = Table(spark, str(tmp_path))
    table.replace(pairs((0, 0)))
    base = table.versions.current()[0]
    for k in range(1, 201):
        if len(table.versions.current()) > 20:
            table.append(pairs((k, k)), f"batch-{k}")
        else:
            # Bypass Spark for most appends to keep the test fast.
            row = pa.table({"k": [k], "v": [k]})
            table.versions.commit(
                lambda path: pq.write_to_dataset(row, path), full=False
            )

    reopened = Table(spark, str(tmp_path))
    assert sorted_rows(reopened.read()) == [(k, k) for k in range(201)]
    assert (
        len(reopened.read().inputFiles()) <= 21
        and reopened.versions.current()[0] == base
    )
    assert max(file.stat().st_size for file in tmp_path.rglob("*.json")) < 4000
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert rows_written < 5 * 201


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    writer_a, writer_b = (VersionedFolder(spark, str(tmp_path)) for _ in range(2))
    with pytest.raises(RuntimeError, match="another writer"):
        writer_a.commit(lambda _: writer_b.commit(lambda _: None, full=True), full=True)
    assert writer_a.current() == writer_b.current()


def test_registered_table_reflects_latest_write_across_sessions(spark, tmp_path, pairs):
    path = str(tmp_path / "it's here")
    other_session = spark.newSession()
    replace_table(pairs((1, 1)), "followed", path)
    assert rows(replace_table(pairs((2, 2), (3, 3)), "followed", path).orderBy("k"))[
        0
    ] == (2, 2)
    KeyedTable(spark, path, ["k"]).upsert(
        pairs((2, 20), (3, -1)), delete_when=F.col("v") < 0
    )
    assert rows(other_session.sql("SELECT * FROM followed")) == [(2, 20)]
    Table(other_session, path).replace(other_session.range(1))
    assert rows(spark.table("followed")) == [(0,)]

    replace_table(pairs((7, 7)), "followed", str(tmp_path / "successor"))
    Table(spark, path).replace(pairs((8, 8)))
    assert rows(spark.table("followed")) == [(7, 7)]


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    scratch_dir = scratch.scratch_folder(spark, "test")
    assert scratch_dir.startswith(spark.conf.get("spark.checkpoint.dir", "file:"))
    assert scratch_dir != scratch.scratch_folder(spark, "test")


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
