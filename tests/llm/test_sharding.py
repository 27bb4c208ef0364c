"""Tests for the Feistel permutation and shard assignment."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortflow.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tests.compare import sorted_rows
from tests.llm.samples import assert_columns_preserved, documents, edge_case_rows


def assert_balanced_and_contiguous(rows, n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("size", [1, 2, 5, 64, 65, 1001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=3)
    permuted_df = spark.range(size).withColumn("to", permutation.forward(F.col("id")))
    rows = permuted_df.withColumn("back", permutation.inverse(F.col("to"))).collect()
    assert sorted(row.to for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutation_is_exact_beyond_double_precision(spark):
    size = 2**60 + 12345
    permutation = FeistelPermutation(size)
    permuted_df = spark.range(size - 50, size).withColumn(
        "to", permutation.forward(F.col("id"))
    )
    rows = permuted_df.withColumn("back", permutation.inverse(F.col("to"))).collect()
    assert all(0 <= row.to < size and row.back == row.id for row in rows)


def test_shard_assignment_is_shuffled_deterministic_and_invertible(spark):
    docs_df = documents(spark, [f"text {i}" for i in range(1003)])
    sharded_df = assign_shards(docs_df, 7)
    rows = sorted(sharded_df.collect())
    assert_balanced_and_contiguous(rows, 7)
    assert [row.row_number for row in rows] == list(range(1003))
    assert abs(np.corrcoef(range(1003), [row.slot for row in rows])[0, 1]) < 0.1
    assert sorted(assign_shards(docs_df.repartition(5, "text"), 7).collect()) == rows
    assert sorted(assign_shards(docs_df, 7, seed=1).collect()) != rows
    computed_row_number = row_number_at(F.col("shard"), F.col("slot"), 1003, 7)
    assert sharded_df.filter(computed_row_number != F.col("row_number")).isEmpty()


def test_written_shards_are_in_slot_order(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_shards(
        assign_shards(documents(spark, ["x"] * 300), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(100))


def test_assigns_shard_and_slot_to_every_edge_case_row(odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs.withColumn("SHARD", F.lit("old")), 5)
    assert_columns_preserved(sharded_df)
    assert_balanced_and_contiguous(sharded_df.collect(), 5)
    assert sorted_rows(sharded_df.select("doc_id", "text", "source")) == sorted_rows(
        edge_case_rows()
    )
    assert assign_shards(no_docs, 5).collect() == []
