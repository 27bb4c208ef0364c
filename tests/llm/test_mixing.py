"""Tests for per-source target sizes, pivotal sampling and corpus mixing."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import queries
from cohortflow.llm.mixing import assign_copies, mix_sources, pivot, repeating_weights
from cohortflow.sources.datasets import create_small_df
from tests.llm.samples import DOCUMENTS_SCHEMA, assert_columns_preserved, split


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    uncapped_weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }
    targets: dict = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in capped
        }


def assert_follows_repeating_weights(rows) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in docs) for source, docs in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        docs, rate = by_source[source], target / max(sizes[source], 1)
        assert all(row.source_size == sizes[source] for row in docs)
        assert all(row.target == pytest.approx(target) for row in docs)
        assert all(
            math.floor(rate) <= row.copies <= math.ceil(rate) <= 3 for row in docs
        )
        sampled_size = sum(row.copies * row.size for row in docs)
        assert abs(sampled_size - target) <= max(row.size for row in docs) / 2 + 1e-6


def test_pivotal_sampling_preserves_total_and_expected_values():
    rng = np.random.default_rng(1)
    sizes = np.array([50, 20, 20, 7, 3, 1])
    masses = np.array([10, 19, 5, 3.5, 0.3, 0.9])
    outcomes = np.array([pivot(masses, sizes, rng.random(6)) for _ in range(20_000)])
    assert np.allclose(outcomes.sum(axis=1), masses.sum())
    assert ((outcomes > 0) & (outcomes < sizes)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) / sizes == pytest.approx(masses / sizes, abs=0.015)


def test_deep_tree_reduction_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(2)
    sources = rng.choices(
        ["tiny", "B", "a", "hot", None, "é"], [1, 30, 60, 300, 40, 20], k=3000
    )
    rows = [(i, "w " * rng.randrange(30), source) for i, source in enumerate(sources)]
    docs = create_small_df(
        spark, rows + [(0, "one row many times", "hot")] * 1500, DOCUMENTS_SCHEMA
    )
    weights = repeating_weights(docs, (5, 2, 1))
    assignments = assign_copies(docs, weights, fan_in=20).collect()
    assert_follows_repeating_weights(assignments)
    assert any(row.target == 3 * row.source_size for row in assignments)
    repartitioned_assignments = assign_copies(
        docs.repartition(3, "text"), weights, fan_in=20
    ).collect()
    assert Counter(repartitioned_assignments) == Counter(assignments)


def test_mix_upsamples_rows_and_drops_unweighted_sources(spark):
    docs = create_small_df(
        spark, [(i, "two words", "abc"[i % 3]) for i in range(300)], DOCUMENTS_SCHEMA
    )
    mixed_docs = mix_sources(docs, {"a": 5.0, "b": 1.0, "absent": 9.0}, share=0.5)
    assert mixed_docs.columns == docs.columns
    assert Counter(row.source for row in mixed_docs.collect()) == {"a": 125, "b": 25}


def test_query_on_realistic_documents(spark, medium_data):
    rows = queries.source_mix(spark, medium_data).collect()
    assert_follows_repeating_weights(rows)
    assert all(row.taken == row.copies * row.size for row in rows)


def test_handles_edge_cases(odd_docs, no_docs):
    docs = odd_docs.withColumns(
        {"size": F.lit("x"), "weight": F.lit("x"), "target": F.lit("x")}
    )
    assignments = assign_copies(docs, repeating_weights(docs, (5, 2, 1)))
    assert_columns_preserved(assignments)
    rows = assignments.collect()
    assert len(rows) == docs.count() and all(
        row.size == len(split(row.text)) for row in rows
    )
    assert_follows_repeating_weights(rows)
    assert mix_sources(no_docs, repeating_weights(no_docs, (5, 2, 1))).collect() == []
