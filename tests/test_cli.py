"""Tests for the command-line interface."""

from __future__ import annotations

import shutil

import pytest

from cohortflow.cli import main
from cohortflow.jobs import reports
from cohortflow.plans.catalog import all_queries, sql_definition
from cohortflow.streaming.users import UserState
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import at, event

QUERIES = all_queries()


def test_list_prints_all_query_names(capsys):
    main(["list"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_unknown_query_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_report", "anywhere"])
    assert "no query named" in capsys.readouterr().err


def test_query_writes_result_to_output_path(spark, awkward_data, tmp_path):
    output_path = str(tmp_path / "flags")
    main(["query", "churn_flags", awkward_data, "--output", output_path])
    sql = sql_definition(QUERIES["churn_flags"])
    assert_matches_sql(spark.read.parquet(output_path), sql, awkward_data)


def test_build_then_report_and_stream(spark, awkward_data, tmp_path, capsys):
    warehouse_dir, input_dir, target_dir = (
        tmp_path / name for name in ("warehouse", "inbox", "live")
    )
    main(["build", "--data-dir", awkward_data, str(warehouse_dir)])
    assert "churn_rate_pct" in capsys.readouterr().out

    for name in ("conversion_by_device", "churn_by_cohort"):
        output_path = str(tmp_path / name)
        main(["report", name, str(warehouse_dir), "--output", output_path])
        assert_same_rows(
            spark.read.parquet(output_path), QUERIES[name](spark, awkward_data)
        )

    input_dir.mkdir()
    shutil.copy(f"{awkward_data}/event_feed.parquet", input_dir)
    main(
        [
            "stream",
            "user-state",
            str(input_dir),
            str(target_dir),
            "--history",
            str(warehouse_dir),
        ]
    )
    sql = sql_definition(QUERIES["stream_user_state"])
    assert_matches_sql(UserState(spark, str(target_dir)).result(), sql, awkward_data)
