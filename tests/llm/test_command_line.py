"""Tests for the corpus query CLI."""

from __future__ import annotations

import pytest

from cohortflow.llm.__main__ import QUERIES, main
from tests.llm.samples import table


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {query.__name__ for query in QUERIES} <= set(capsys.readouterr().out.split())


def test_query_writes_result_to_parquet(spark, small_data, tmp_path):
    main(["shuffled_shards", small_data, str(tmp_path / "shards")])
    output_rows = (
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "size").collect()
    )
    texts = {row["doc_id"]: row["text"] for row in table(small_data, "documents")}
    assert dict(output_rows) == {
        doc_id: len(text.encode()) + 16 for doc_id, text in texts.items()
    }
