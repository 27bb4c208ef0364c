"""Tests for near-duplicate detection against an exact all-pairs reference implementation."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortflow.llm import queries
from cohortflow.llm.components import connected_components
from cohortflow.llm.minhash import (
    Similarity,
    estimate_similarity,
    minhash_samples,
    hamming_distances,
    odd_sketches,
)
from cohortflow.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from cohortflow.plans.catalog import sql_definition
from cohortflow.sources.datasets import create_small_df
from tests.compare import assert_matches_sql
from tests.llm.samples import assert_columns_preserved, documents, random_words


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def smallest_reachable(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def reference_duplicate_groups(texts: dict[int, str], width: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index, edges = defaultdict(list), []
    for a, doc_shingles in shingle_sets.items():
        overlaps = Counter(
            b for shingle in doc_shingles for b in inverted_index[shingle]
        )
        edges += [
            (a, b)
            for b, n in overlaps.items()
            if 5 * n >= 4 * (len(doc_shingles) + len(shingle_sets[b]) - n)
        ]
        for shingle in doc_shingles:
            inverted_index[shingle].append(a)
    component = smallest_reachable(shingle_sets, edges)
    return sorted(
        (i, len(shingle_sets[i]), component[i], component[i] == i) for i in shingle_sets
    )


def with_replaced_words(rng: random.Random, words: list[str], count: int) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), count):
        words[index] = f"new{rng.randrange(10**9)}"
    return words


@pytest.mark.parametrize("shared, tolerance", [(800, 0.03), (950, 0.012), (990, 0.006)])
def test_odd_sketches_estimate_high_similarity_within_tolerance(shared, tolerance):
    hashes = np.random.default_rng(shared).integers(0, 2**64, (300, 1000), np.uint64)
    full_sketches, subset_sketches = (
        odd_sketches(minhash_samples(list(hashes[:, :n]))) for n in (1000, shared)
    )
    errors = (
        estimate_similarity(hamming_distances(full_sketches, subset_sketches))
        - shared / 1000
    )
    assert abs(errors.mean()) < tolerance / 4 and errors.std() < tolerance
    assert (
        hamming_distances(full_sketches, subset_sketches).max()
        <= Similarity(percent=shared // 10).max_odd_bits
    )


@pytest.mark.parametrize("percent", [30, 50, 80, 95, 100])
def test_banding_meets_target_false_negative_rate(percent):
    bands, rows = Similarity(percent=percent).banding
    assert (1 - (percent / 100) ** rows) ** bands <= 1e-5


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((400, leaf) for leaf in range(100, 400)), (7, 7)]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(50)]
    actual = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    ).collect()
    expected = smallest_reachable(range(600), edges)
    assert sorted(actual) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_finds_all_duplicates_in_skewed_buckets_with_small_tiles(spark):
    rng = random.Random(2)
    original, passage, chain = (random_words(rng, 100) for _ in range(3))
    corpus = [
        with_replaced_words(rng, original, rng.choice([1, 2, 2, 3])) for _ in range(150)
    ]
    corpus += [
        passage + random_words(rng, rng.choice([11, 13, 14, 40])) for _ in range(80)
    ]
    for _ in range(10):
        chain = with_replaced_words(rng, chain, 2)
        corpus.append(chain)
    for length in (79, 80, 81):
        words = random_words(rng, 103)
        corpus += [words, words[: length + 3]]
    corpus += [random_words(rng, 30)] * 150 + [
        ["Few", "WORDS"],
        ["few", "words"],
        ["É"],
        ["é"],
    ]
    texts = [" ".join(words) for words in rng.sample(corpus, len(corpus))]
    groups_df = find_near_duplicates(
        documents(spark, texts), Similarity(width=4), tile_shingles=8000
    )
    assert sorted(groups_df.collect()) == reference_duplicate_groups(
        dict(enumerate(texts)), 4
    )


def test_query_matches_sql_definition(spark, medium_data):
    query = queries.near_duplicate_groups
    assert_matches_sql(query(spark, medium_data), sql_definition(query), medium_data)


def test_handles_edge_case_rows(odd_docs):
    counts = Counter(map(tuple, find_near_duplicates(odd_docs).collect()))
    assert counts.total() == odd_docs.count()
    assert (
        counts[1, 56, 1, True],
        counts[1, 36, 1, True],
        counts[2, 56, 1, False],
    ) == (2, 1, 1)
    assert (counts[3, 0, 3, True], counts[4, 0, 4, True], counts[5, 0, 5, True]) == (
        2,
        1,
        1,
    )
    assert (
        counts[6, 1, 6, True]
        == counts[9, 1, 9, True]
        == counts[None, 0, None, True]
        == 1
    )


def test_deduplication_keeps_one_row_per_group(odd_docs, no_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert_columns_preserved(deduplicated_df)
    id_counts = Counter(row.doc_id for row in deduplicated_df.collect())
    assert id_counts == Counter([1, 1, *range(3, 10), None, None, -(2**63), 2**63 - 1])
    assert drop_near_duplicates(no_docs).collect() == []
